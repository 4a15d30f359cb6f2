"""Column-expression decoders and encoders: ride JSON, sensor CSV lines, words, person records."""
