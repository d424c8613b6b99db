"""Validation and flattening of one archive line into a raw event, as column expressions.

A line is accepted when it is exactly one JSON object whose envelope can be stored:
``id`` and ``type`` present and not null, ``actor`` and ``repo`` absent or objects,
``created_at`` absent, null or a parseable date-time, no U+0000 in an envelope string
or in a payload key, and no NaN.  Everything runs as built-in expressions over the
VARIANT type, so validation stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the ASCII
# file, group, record and unit separators.  Archive lines are trimmed of these.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# In JSON text, an escaped backslash (kept) or an escaped U+0000 (removed).  The
# first branch consumes backslash pairs so that a written backslash followed by
# "u0000" is not mistaken for the escape.
_NUL_ESCAPE = r"(\\\\)|\\u0000"
# After removing backslash pairs and escaped quotes, a key containing U+0000 is a
# string holding the escape that is closed by a quote and followed by a colon.
_ESCAPE_PAIRS = r'\\\\|\\"'
_NUL_IN_KEY = r'\\u0000[^"]*":'

# A JSON number equal to zero (a falsy payload), as serialised text.
_ZERO_NUMBER = r"^-?0+(\.0*)?([eE][-+]?[0-9]+)?$"

# Reasons a non-blank line is not loaded.
REASON_MALFORMED = "malformed_json"
REASON_PARSER_LIMIT = "beyond_parser_limits"
REASON_SEVERAL_VALUES = "trailing_data"
REASON_NOT_OBJECT = "not_an_object"
REASON_NO_ID = "missing_id"
REASON_NO_TYPE = "missing_type"
REASON_BAD_ENVELOPE = "bad_envelope_value"
REASON_ACTOR = "actor_not_object"
REASON_REPO = "repo_not_object"
REASON_TIME = "bad_created_at"
REASON_NUL_ENVELOPE = "nul_in_envelope"
REASON_NUL_KEY = "nul_in_payload_key"

# Coarser reasons, for reports.
REASON_GROUPS = {
    "malformed": [REASON_MALFORMED, REASON_PARSER_LIMIT, REASON_SEVERAL_VALUES],
    "not_object": [REASON_NOT_OBJECT],
    "missing_field": [REASON_NO_ID, REASON_NO_TYPE, REASON_BAD_ENVELOPE],
    "bad_actor_or_repo": [REASON_ACTOR, REASON_REPO],
    "bad_time": [REASON_TIME],
    "null_character": [REASON_NUL_ENVELOPE, REASON_NUL_KEY],
}


def reason_group(reason: Column) -> Column:
    """The coarser reason that a reason belongs to."""
    return F.coalesce(*[F.when(reason.isin(fine), F.lit(coarse)) for coarse, fine in REASON_GROUPS.items()])


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    return F.btrim(text, F.lit(STRIP_CHARS))


def _vget(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(v: Column) -> Column:
    """Variant type name, null when the value is absent; ``VOID`` for JSON null."""
    return F.schema_of_variant(v)


def _is_scalar(kind: Column) -> Column:
    return ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")


def _has_nul(s: Column) -> Column:
    return F.coalesce(F.instr(s, "\u0000") > 0, F.lit(False))


def parse_line(text: Column) -> Column:
    """Parse a trimmed line as the first of two array elements.

    The second is a digest of the line: where text after the line's object closes the
    array early, or adds values, it is not found in its place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), line_digest(text), F.lit('"]')))


def line_digest(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def as_text(line: Column, field: str) -> Column:
    """A field of the line's object as the text it is written in; of repeated keys the last one counts."""
    return F.from_json(line, f"{field} string")[field]


# ISO 8601 date-times, basic or extended, with optional seconds, fraction and zone.
# An hour of 24 with nothing after it is midnight of the next day.
_DAY_END = r"[T ]24(:?00){1,2}([.,]0+)?(?:Z|z|[+-]\d{2}(?::?\d{2})?)?$"
_DATE_TIME = (
    r"^(\d{4})-?(\d{2})-?(\d{2})[T ](\d{2}):?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?(?:Z|z|[+-]\d{2}(?::?\d{2})?)?$"
)


def date_time(text: Column) -> Column:
    """The written wall time of an ISO 8601 date-time, to the microsecond; null for any other text."""
    plain = F.regexp_replace(text, _DATE_TIME, "$1-$2-$3 $4:$5:0$6.0$7")
    # absent seconds and fractions leave their leading zero alone; drop it where they are written
    plain = F.regexp_replace(F.regexp_replace(plain, r":0(\d{2}\.)", ":$1"), r"\.0(\d{1,6})\d*$", ".$1")
    written = F.when(text.rlike(_DATE_TIME), plain.try_cast("timestamp_ntz"))
    midnight = F.regexp_replace(text, _DAY_END, "T00:00")
    next_day = F.regexp_replace(midnight, _DATE_TIME, "$1-$2-$3").try_cast("timestamp_ntz") + F.expr("INTERVAL '1' DAY")
    return F.coalesce(written, F.when(text.rlike(_DAY_END) & midnight.rlike(_DATE_TIME), next_day))


def beyond_parser(text: Column) -> Column:
    """Whether an unparsed line may be sound JSON beyond the parser's limits: a very long line, or one
    with enough brackets to be nested too deep."""
    brackets = F.length(text) - F.length(F.translate(text, "[{", ""))
    return (F.length(text) >= 16_000_000) | (brackets >= 900)


def classify(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the parsed envelope and ``reject_reason`` (null for an accepted line).

    Adds ``id``, ``event_type``, ``actor_login``, ``repo_name``, ``created_at`` and
    ``payload`` (JSON text, scrubbed).  The line is parsed once; the later
    projections read the parsed value (Spark does not inline a parse that several
    expressions reference).  Whole-document work is kept to the one parse and the
    payload's serialisation: whether the line is an object is read from its first
    character, the payload's kind from its JSON text, and the U+0000 rules only
    run on payloads that contain the escape at all.
    """
    keep = df.columns
    text = F.col(text_col)
    p = df.select(*keep, parse_line(text).alias("_wrapped"), text.startswith("{").alias("_brace"))
    w = F.col("_wrapped")
    p = p.select(
        *keep,
        "_brace",
        w.isNull().alias("_malformed"),
        (F.try_variant_get(w, "$[1]", "string") == line_digest(text)).alias("_alone"),
        *[_vget(w, "$[0]" + path[1:]).alias(name) for name, path in _ENVELOPE_PATHS.items()],
    )
    p = p.select(
        *keep, "_brace", "_malformed", "_alone", *_ENVELOPE_PATHS.keys(),
        *[_kind(F.col(name)).alias(f"{name}_kind") for name in _SMALL_FIELDS],
        *[F.try_variant_get(F.col(name), "$", "string").alias(f"{name}_s") for name in _STRING_FIELDS],
        F.to_json(F.col("_payload_v")).alias("_payload_json"),
    )
    # whole numbers of more than 38 digits keep them when the payload is copied from the line as text;
    # a parsed one is written with an exponent, which is quick to rule out
    parsed_json = F.col("_payload_json")
    exponent = parsed_json.contains("E") & reduce(Column.__or__, [parsed_json.contains(f"E{digit}") for digit in range(1, 10)])
    copied = parsed_json.startswith("{") & exponent & text.rlike("[0-9]{39}")
    payload_json = F.col("_payload_text")
    # columns of their own, since each is read several times
    p = p.withColumns({
        "_created": date_time(F.col("_time_v_s")),
        "_payload_text": F.when(copied, F.coalesce(as_text(text, "payload"), parsed_json)).otherwise(parsed_json),
    }).withColumn("_payload_nul", payload_json.contains("\\u0000"))

    def present(name: str) -> Column:
        return F.col(name).isNotNull() & (F.col(f"{name}_kind") != "VOID")

    def scalar(name: str) -> Column:
        return F.coalesce(_is_scalar(F.col(f"{name}_kind")), F.lit(True))

    falsy = (
        payload_json.isNull()
        | payload_json.isin("null", "false", '""', "[]", "{}")
        | (~payload_json.startswith("{") & payload_json.rlike(_ZERO_NUMBER))
    )
    has_nul = F.col("_payload_nul")
    scrubbed = F.when(has_nul, F.regexp_replace(payload_json, _NUL_ESCAPE, "$1")).otherwise(payload_json)
    payload = F.when(falsy, F.lit("{}")).otherwise(scrubbed)
    nul_key = has_nul & F.regexp_replace(payload_json, _ESCAPE_PAIRS, "").rlike(_NUL_IN_KEY)
    time_ok = ~present("_time_v") | ((F.col("_time_v_kind") == "STRING") & F.col("_created").isNotNull())
    nul_envelope = F.lit(False)
    for name in _STRING_FIELDS:
        nul_envelope = nul_envelope | _has_nul(F.col(f"{name}_s"))
    envelope_scalar = scalar("_id_v") & scalar("_type_v") & scalar("_login_v") & scalar("_name_v")

    reason = (
        F.when(F.col("_malformed") & beyond_parser(text), F.lit(REASON_PARSER_LIMIT))
        .when(F.col("_malformed"), F.lit(REASON_MALFORMED))
        .when(~F.coalesce("_alone", F.lit(False)), F.lit(REASON_SEVERAL_VALUES))
        .when(~F.col("_brace"), F.lit(REASON_NOT_OBJECT))
        .when(~present("_id_v"), F.lit(REASON_NO_ID))
        .when(~present("_type_v"), F.lit(REASON_NO_TYPE))
        .when(F.col("_actor_v").isNotNull() & ~F.col("_actor_v_kind").startswith("OBJECT"), F.lit(REASON_ACTOR))
        .when(F.col("_repo_v").isNotNull() & ~F.col("_repo_v_kind").startswith("OBJECT"), F.lit(REASON_REPO))
        .when(~envelope_scalar, F.lit(REASON_BAD_ENVELOPE))
        .when(~time_ok, F.lit(REASON_TIME))
        .when(nul_envelope, F.lit(REASON_NUL_ENVELOPE))
        .when(nul_key, F.lit(REASON_NUL_KEY))
    )
    parsed = F.struct(
        reason.alias("reject_reason"),
        # a number keeps its own digits, which a numeric value would round or shorten
        F.when(F.col("_id_v_kind") == "STRING", F.col("_id_v_s")).otherwise(
            F.coalesce(as_text(text, "id"), F.col("_id_v_s"))).alias("id"),
        F.col("_type_v_s").alias("event_type"),
        F.col("_login_v_s").alias("actor_login"),
        F.col("_name_v_s").alias("repo_name"),
        F.col("_created").alias("created_at"),
        payload.alias("payload"),
    )
    # Emitted through a generator: a later filter on these columns (accepted or
    # rejected lines) then stays above the parse instead of being pushed below it
    # with the whole parse inlined into the filter condition.
    return p.select(*keep, F.inline(F.array(parsed)))


# Envelope values read from the line's top-level object.
_ENVELOPE_PATHS = {
    "_id_v": "$.id",
    "_type_v": "$.type",
    "_actor_v": "$.actor",
    "_repo_v": "$.repo",
    "_login_v": "$.actor.login",
    "_name_v": "$.repo.name",
    "_time_v": "$.created_at",
    "_payload_v": "$.payload",
}
_STRING_FIELDS = ["_id_v", "_type_v", "_login_v", "_name_v", "_time_v"]
_SMALL_FIELDS = ["_id_v", "_type_v", "_actor_v", "_repo_v", "_login_v", "_name_v", "_time_v"]
