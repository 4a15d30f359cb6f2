"""The person registry and the word index as stored tables."""

from __future__ import annotations

import contextlib
import io
import re
import uuid

from tidewater.plans import registry, search

LINES = "line_id bigint, ssn string, firstname string, lastname string"


def _versions(rows):
    """Versions of each person's name, row by row."""
    found = {}
    for line_id, ssn, *name in sorted(set(rows)):
        versions = found.setdefault(ssn, [])
        if versions and versions[-1]["name"] == name:
            versions[-1]["n"] += 1
        else:
            if versions:
                versions[-1]["to"] = line_id
            versions.append({"name": name, "from": line_id, "to": None, "n": 1})
    return sorted((ssn, i + 1, *v["name"], v["from"], v["to"], v["n"])
                  for ssn, versions in found.items() for i, v in enumerate(versions))


# Persons made up for the test.
FILES = [
    [(1, "a", "Ann", "Lee"), (4, "a", "Ann", "Lee"), (9, "a", "Ann", None), (12, "b", "Bo", None)],
    [(2, "a", "Anne", "Lee"), (13, "b", "Bo", None), (14, "b", "Bo", ""), (15, "b", "bo", "")],
    [(10, "a", "Ann", None), (11, "a", "Ann", "Lee"), (30, "c", "Cy", "Öz")],
]


def test_files_merge_in_any_order_and_more_than_once(spark):
    for order in ((0, 1, 2), (2, 1, 0)):
        name, loaded = f"people_{uuid.uuid4().hex}", []
        for i in (*order, order[0]):
            registry.merge_persons(spark.createDataFrame(FILES[i], LINES), name)
            loaded += FILES[i]
            assert _text(_rows_of(spark, name)) == _text(_versions(loaded))


def _rows_of(spark, name):
    return [tuple(r) for r in registry.read_registry(spark, name).collect()]


def _text(rows):
    return sorted(map(repr, rows))


def test_an_unfinished_load_is_not_read(spark):
    name = f"people_{uuid.uuid4().hex}"
    registry.merge_persons(spark.createDataFrame(FILES[0], LINES), name)
    before = _text(_rows_of(spark, name))
    # Lines and versions written by a load that was stopped before its last step.
    spark.sql(f"INSERT INTO {name}_lines VALUES ('a', 3, 'Zoe', 'Lee', 'stopped', 1)")
    spark.sql(f"INSERT INTO {name}_versions VALUES ('a', 9, 'Zoe', 'Lee', 3, null, 1, 'stopped', 1)")
    assert _text(_rows_of(spark, name)) == before
    registry.merge_persons(spark.createDataFrame(FILES[1], LINES), name)
    assert _text(_rows_of(spark, name)) == _text(_versions(FILES[0] + FILES[1]))


def test_versions_carry_over_blocks_of_lines(spark):
    rows = [(i, "x" if i % 3 else "y", "AB"[i // 7 % 2], None) for i in range(100)]
    got = registry.name_versions(spark.createDataFrame(rows, LINES), block_lines=10)
    assert _text(map(tuple, got.collect())) == _text(_versions(rows))


def test_finding_a_word_reads_one_shelf(spark, scratch):
    lines = spark.createDataFrame([("a", 1, "Sea and sand"), ("a", 2, "the SEA"), ("b", 1, "sand"), ("c", 1, "...")],
                                  "file_name string, line_no bigint, text string")
    folder = f"{scratch}/index-{uuid.uuid4().hex}"
    search.store_index(search.word_index(lines), folder)
    found = search.find_word(spark, folder, "Sea")
    row, = found.collect()
    assert (row.word, row.file_name, row["count"], row.first_line_no, row.n_files) == ("sea", "a", 2, 1, 1)
    assert abs(row.weight - 2 * 1.0986122886681098) < 1e-12
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert re.search(r"PartitionFilters: \[[^]]*\(shelf#\d+ = \d+\)", plan.getvalue())
    assert "EqualTo(word,sea)" in plan.getvalue()
    assert search.stored_index(spark, folder).count() == 5
    assert search.find_word(spark, folder, "absent").isEmpty()
