"""Reader and writer options that let data round-trip through each file format."""

_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

WRITE_OPTIONS = {
    # A lookup by id reads at least one page, so pages are kept to a few thousand ids.
    "parquet": {"parquet.page.size": str(128 * 2**10)},
    "csv": {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
READ_OPTIONS = {
    # Merge schemas because one directory may contain files from several versions of the extractor.
    "parquet": {"mergeSchema": "true"},
    "json": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
}
