"""CSV readers and writers.

Registry downloads are read by header name (their column order is not
stable); log extracts and staged tables are read positionally against a
declared schema.  Gzip files are decoded by extension.  Empty fields, quoted
or not, read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Journal directory download: header -> column, in order.
DOAJ_HEADERS = {
    "Journal title": "title",
    "Alternative title": "alt_title",
    "Journal ISSN (print version)": "issn",
    "Journal EISSN (online version)": "e_issn",
    "When did the journal start to publish all content using an open license?": "year",
    "Journal license": "license",
}
DOAJ_TYPES = {"year": "int"}

# PubMed Central id file: header -> column.
PMC_HEADERS = {"DOI": "doi", "PMCID": "pmcid", "Release Date": "release_date"}


def empty_as_null(col):
    return F.when(F.length(col) > 0, col)


def read_csv_columns(spark: SparkSession, path: str, mapping: dict[str, str],
                     types: dict[str, str] | None = None) -> DataFrame:
    """Pick CSV columns by header name, rename and type them.

    Values are read as text; ``types`` casts named columns with ``try_cast``
    so a malformed number becomes NULL instead of failing the load.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("mode", "FAILFAST").csv(path))
    missing = [h for h in mapping if h not in raw.columns]
    if missing:
        raise ValueError(f"CSV {path} lacks headers {missing}")
    types = types or {}
    cols = []
    for header, name in mapping.items():
        value = empty_as_null(F.col(f"`{header}`"))
        if name in types:
            value = value.try_cast(types[name])
        cols.append(value.alias(name))
    return raw.select(*cols)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = False, multi_line: bool = False) -> DataFrame:
    """Positional CSV load against a declared schema; a malformed row fails the load.

    ``multi_line`` reads quoted line breaks inside fields; it makes each file a
    single split, so it stays off for large machine-written extracts.
    """
    return (spark.read.schema(schema).option("header", header).option("escape", '"')
            .option("multiLine", multi_line).option("mode", "FAILFAST").csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export a result as CSV with a header."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)
