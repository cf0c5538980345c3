"""Library tests. Set ``TEST_DATA_DIR`` to the folder containing the sample tables."""
