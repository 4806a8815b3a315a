"""Typing of JSON work records.

A work record arrives as one JSON text.  It is parsed once with ``from_json``
against a schema whose leaves are all strings, so that quoted and bare values
(``"true"`` and ``true``, ``"2"`` and ``2``) read alike; each typed leaf is then
cast strictly.  A record is valid when the text is exactly one JSON object and
every typed leaf that holds a value casts.  Location and author lists are read
at their first ``max_items`` positions, then NULL elements are dropped, so an
element past the cap never moves up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oalake.config import MAX_ITEMS

S = T.StringType()

LOCATION_FIELDS = ["updated", "url", "url_for_pdf", "url_for_landing_page", "evidence", "license",
                   "version", "host_type", "is_best", "pmh_id", "endpoint_id", "oa_date"]
RAW_LOCATION = T.StructType([T.StructField(name, S) for name in LOCATION_FIELDS])
RAW_AUTHOR = T.StructType([T.StructField("given", S), T.StructField("family", S),
                           T.StructField("ORCID", S), T.StructField("authenticated-orcid", S)])
RAW_WORK = T.StructType([
    T.StructField("doi", S), T.StructField("is_oa", S), T.StructField("oa_status", S),
    T.StructField("best_oa_location", RAW_LOCATION), T.StructField("first_oa_location", RAW_LOCATION),
    T.StructField("oa_locations", T.ArrayType(RAW_LOCATION)), T.StructField("data_standard", S),
    T.StructField("title", S), T.StructField("year", S), T.StructField("journal_is_oa", S),
    T.StructField("journal_is_in_doaj", S), T.StructField("journal_issns", S),
    T.StructField("journal_issn_l", S), T.StructField("journal_name", S), T.StructField("publisher", S),
    T.StructField("published_date", S), T.StructField("updated", S), T.StructField("genre", S),
    T.StructField("z_authors", T.ArrayType(RAW_AUTHOR)),
])

LOCATION = T.StructType([
    T.StructField("updated", T.TimestampNTZType()), T.StructField("url", S),
    T.StructField("url_for_pdf", S), T.StructField("url_for_landing_page", S),
    T.StructField("evidence", S), T.StructField("license", S), T.StructField("version", S),
    T.StructField("host_type", S), T.StructField("is_best", T.BooleanType()),
    T.StructField("pmh_id", S), T.StructField("endpoint_id", S), T.StructField("oa_date", T.DateType()),
])
AUTHOR = T.StructType([T.StructField("given", S), T.StructField("family", S), T.StructField("ORCID", S),
                       T.StructField("authenticated_orcid", T.BooleanType())])

# The 21 columns of a typed work, in order.
WORK_COLUMNS = ["doi", "doi_url", "is_oa", "oa_status", "best_oa_location", "first_oa_location",
                "oa_locations", "data_standard", "title", "year", "journal_is_oa", "journal_is_in_doaj",
                "journal_issns", "journal_issn_l", "journal_name", "publisher", "published_date",
                "updated", "genre", "z_authors", "json_data"]
# The history record packs the same fields with first_oa_location last.
HISTORY_RECORD_COLUMNS = [c for c in WORK_COLUMNS if c != "first_oa_location"] + ["first_oa_location"]

DOI_URL_PREFIX = "https://doi.org/"

_DATE_TEXT = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"
_TIME_TEXT = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\s*$"


def to_bool(text: Column) -> Column:
    """``true``/``false`` in any case; anything else is NULL."""
    low = F.lower(F.trim(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def to_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE_TEXT), F.trim(text).try_cast("date"))


def to_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_TIME_TEXT), F.trim(text).try_cast("timestamp_ntz"))


def _bad(text: Column, typed: Column) -> Column:
    """A leaf holding a value that does not cast."""
    return text.isNotNull() & typed.isNull()


def parse_location(raw: Column) -> Column:
    """A raw location struct to a typed location; NULL in gives NULL out."""
    typed = F.struct(
        to_timestamp(raw["updated"]).alias("updated"),
        *[raw[name].alias(name) for name in
          ["url", "url_for_pdf", "url_for_landing_page", "evidence", "license", "version", "host_type"]],
        to_bool(raw["is_best"]).alias("is_best"),
        raw["pmh_id"].alias("pmh_id"), raw["endpoint_id"].alias("endpoint_id"),
        to_date(raw["oa_date"]).alias("oa_date"),
    )
    return F.when(raw.isNotNull(), typed)


def location_is_bad(raw: Column) -> Column:
    return (_bad(raw["updated"], to_timestamp(raw["updated"]))
            | _bad(raw["is_best"], to_bool(raw["is_best"]))
            | _bad(raw["oa_date"], to_date(raw["oa_date"])))


def parse_author(raw: Column) -> Column:
    """A raw author struct to a typed author, renaming ``authenticated-orcid``."""
    typed = F.struct(raw["given"].alias("given"), raw["family"].alias("family"),
                     raw["ORCID"].alias("ORCID"),
                     to_bool(raw["authenticated-orcid"]).alias("authenticated_orcid"))
    return F.when(raw.isNotNull(), typed)


def author_is_bad(raw: Column) -> Column:
    return _bad(raw["authenticated-orcid"], to_bool(raw["authenticated-orcid"]))


def capped(raw_array: Column, max_items: int | None) -> Column:
    arr = F.coalesce(raw_array, F.array())
    return arr if max_items is None else F.slice(arr, 1, max_items)


def parse_locations(raw_array: Column, max_items: int | None = MAX_ITEMS) -> Column:
    """The first ``max_items`` elements, NULLs dropped, each typed; missing gives ``[]``."""
    kept = F.filter(capped(raw_array, max_items), lambda x: x.isNotNull())
    return F.transform(kept, parse_location)


def parse_authors(raw_array: Column, max_items: int | None = MAX_ITEMS) -> Column:
    kept = F.filter(capped(raw_array, max_items), lambda x: x.isNotNull())
    return F.transform(kept, parse_author)


# Field that closes the wrapped text; it holds the digest of the text before it.
_END = "_end_of_text"


def parse_records(data: Column, schema: T.StructType = RAW_WORK) -> Column:
    """Parse a JSON text once, as the first element of a two-element array, to an array of ``schema`` structs.

    The second element holds a digest of the text.  It is read back only when the text
    is one whole value: malformed text, a second value, or brackets that close the array
    early all lose it, and no text can hold its own digest.  So one parse both types the
    record and checks that the text is exactly one object.
    """
    closed = T.StructType([*schema.fields, T.StructField(_END, S)])
    text = F.concat(F.lit("["), data, F.lit(f',{{"{_END}":"'), F.md5(data), F.lit('"}]'))
    return F.from_json(text, T.ArrayType(closed), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def single_record(parsed: Column, data: Column) -> Column:
    """The parsed struct when the text ``data`` was exactly one JSON object, else NULL."""
    return F.when((F.size(parsed) == 2) & (parsed[1][_END] == F.md5(data)), parsed[0])


def with_mixed_lists(raw: Column, data: Column) -> Column:
    """``raw`` with the objects of those location and author lists that also hold other values.

    One such value makes the parser drop the whole list.  Only missing lists are
    read again, as variants; values that are no objects become NULL elements.
    """
    def objects(name: str) -> Column:
        schema = RAW_WORK[name].dataType.simpleString().replace("authenticated-orcid", "`authenticated-orcid`")
        again = F.try_variant_get(F.try_parse_json(data), f"$.{name}", schema)
        return F.coalesce(raw[name], again)

    return F.when(raw.isNotNull(), raw.withField("oa_locations", objects("oa_locations")).withField("z_authors", objects("z_authors")))


def record_is_valid(raw: Column, max_items: int | None = MAX_ITEMS) -> Column:
    """True when the record types cleanly; see the module docstring."""
    top_bad = (_bad(raw["is_oa"], to_bool(raw["is_oa"]))
               | _bad(raw["journal_is_oa"], to_bool(raw["journal_is_oa"]))
               | _bad(raw["journal_is_in_doaj"], to_bool(raw["journal_is_in_doaj"]))
               | _bad(raw["data_standard"], raw["data_standard"].try_cast("bigint"))
               | _bad(raw["published_date"], to_date(raw["published_date"]))
               | _bad(raw["updated"], to_timestamp(raw["updated"]))
               | (raw["best_oa_location"].isNotNull() & location_is_bad(raw["best_oa_location"]))
               | (raw["first_oa_location"].isNotNull() & location_is_bad(raw["first_oa_location"]))
               | F.exists(capped(raw["oa_locations"], max_items),
                          lambda x: x.isNotNull() & location_is_bad(x))
               | F.exists(capped(raw["z_authors"], max_items),
                          lambda x: x.isNotNull() & author_is_bad(x)))
    return raw.isNotNull() & ~F.coalesce(top_bad, F.lit(False))


def work_columns(data: Column, raw: Column, max_items: int | None = MAX_ITEMS) -> list[Column]:
    """The 21 typed work columns built from a parsed raw struct."""
    return [
        raw["doi"].alias("doi"),
        F.concat(F.lit(DOI_URL_PREFIX), raw["doi"]).alias("doi_url"),
        to_bool(raw["is_oa"]).alias("is_oa"),
        raw["oa_status"].alias("oa_status"),
        parse_location(raw["best_oa_location"]).alias("best_oa_location"),
        parse_location(raw["first_oa_location"]).alias("first_oa_location"),
        parse_locations(raw["oa_locations"], max_items).alias("oa_locations"),
        raw["data_standard"].try_cast("bigint").alias("data_standard"),
        raw["title"].alias("title"),
        raw["year"].alias("year"),
        to_bool(raw["journal_is_oa"]).alias("journal_is_oa"),
        to_bool(raw["journal_is_in_doaj"]).alias("journal_is_in_doaj"),
        raw["journal_issns"].alias("journal_issns"),
        raw["journal_issn_l"].alias("journal_issn_l"),
        raw["journal_name"].alias("journal_name"),
        raw["publisher"].alias("publisher"),
        to_date(raw["published_date"]).alias("published_date"),
        to_timestamp(raw["updated"]).alias("updated"),
        raw["genre"].alias("genre"),
        parse_authors(raw["z_authors"], max_items).alias("z_authors"),
        data.alias("json_data"),
    ]


# Top-level fields read from payloads without typing the whole record.
_TOP_TEXT = T.StructType([T.StructField("oa_status", S), T.StructField("publisher", S)])



def with_payload_fields(df, data_col: str = "response_jsonb", name: str = "payload"):
    """Add a struct column ``name`` with the payload's top-level ``oa_status`` and ``publisher``.

    The parse sits behind a one-element ``explode``, so every later reference
    (filters, the publisher rules) reads the parsed struct instead of repeating
    the parse.
    """
    parsed = df.select("*", F.explode(F.array(parse_records(F.col(data_col), _TOP_TEXT))).alias("_top"))
    return parsed.withColumn(name, single_record(F.col("_top"), F.col(data_col))).drop("_top")
