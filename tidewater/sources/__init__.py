"""Readers and writers: topic tables and streams, validated files, header text shards, stored tables."""
