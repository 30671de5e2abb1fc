"""Reading the study's tables and code books."""

from rxforms.sources.codebooks import (
    Codebook,
    CodebookError,
    codebook,
    sorted_codebook,
    validated_codebooks,
)
from rxforms.sources.tables import (
    FileSource,
    JdbcSource,
    RangeSplit,
    FormTables,
    load_form_tables,
    range_predicates,
    read_query,
    read_table,
)

__all__ = [
    "Codebook",
    "CodebookError",
    "FileSource",
    "FormTables",
    "JdbcSource",
    "RangeSplit",
    "codebook",
    "load_form_tables",
    "range_predicates",
    "read_query",
    "read_table",
    "sorted_codebook",
    "validated_codebooks",
]
