"""JSON and URI column expressions for decoding request logs and untyped messages.

Decoding is strict where Spark's ``from_json`` is lax: a body is valid only if
it is exactly one JSON value, and each member must have the JSON type the
record declares (a string is not a number, ``2.5`` is not an integer). The
checks use ``try_parse_json`` and ``schema_of_variant``, so they stay inside the
JVM and never throw on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ------------------------------------------------------------------------ JSON

def single_json_value(text: Column | str) -> Column:
    """True when ``text`` holds exactly one JSON value (surrounding white space allowed)."""
    # A stray closing bracket ends the array early but breaks the object, and the other way round.
    in_array = F.concat(F.lit("["), _c(text), F.lit("]"))
    in_object = F.concat(F.lit('{"v":'), _c(text), F.lit("}"))
    return F.coalesce((F.json_array_length(in_array) == 1) & F.json_object_keys(in_object).isNotNull(),
                      F.lit(False))


def parse_json_value(text: Column | str) -> Column:
    """The variant of ``text`` if it is one JSON value, else SQL NULL."""
    return F.when(single_json_value(text), F.try_parse_json(_c(text)))


def json_type(value: Column) -> Column:
    """JSON type of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN or VOID (null)."""
    return F.schema_of_variant(value)


def member(value: Column, name: str) -> Column:
    """Member ``name`` of a JSON object as a variant; SQL NULL when absent."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_json_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_json_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_json_integer(value: Column) -> Column:
    return F.coalesce(json_type(value) == "BIGINT", F.lit(False))


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def is_json_int32(value: Column) -> Column:
    v = as_long(value)
    return is_json_integer(value) & v.between(INT_MIN, INT_MAX)


def _field_errors(value: Column, fields: list[tuple[str, str, bool]]) -> Column:
    """First problem of an object against ``(name, kind, required)`` fields, or NULL."""
    err = F.when(value.isNull(), F.lit("malformed JSON")).when(~is_json_object(value),
                                                                  F.lit("not a JSON object"))
    for name, kind, required in fields:
        m = member(value, name)
        check = {"string": is_json_string, "int": is_json_int32}[kind](m)
        if required:
            err = err.when(m.isNull(), F.lit(f"missing {name}"))
        err = err.when(m.isNotNull() & ~check, F.lit(f"{name} is not a JSON {kind}"))
    return err


GUITAR_FIELDS = [("make", "string", True), ("model", "string", True), ("quantity", "int", False)]
PLAYER_FIELDS = [("nickname", "string", True), ("characterClass", "string", True), ("level", "int", True)]


def parse_members(df: DataFrame, body: str, fields: list[tuple[str, str, bool]], prefix: str) -> DataFrame:
    """Adds ``<prefix>v`` (the parsed body) and ``<prefix><name>`` for each member, each parsed once.

    Separate projections keep the optimizer from inlining the JSON parse into
    every place a member is read.
    """
    parsed = df.withColumn(f"{prefix}v", parse_json_value(body))
    return parsed.withColumns({f"{prefix}{name}": member(F.col(f"{prefix}v"), name)
                               for name, _, _ in fields})


def _record_error(body: str, fields, prefix: str) -> Column:
    v = F.col(f"{prefix}v")
    err = (F.when(F.col(body).isNull(), F.lit("missing body"))
           .when(v.isNull(), F.lit("malformed JSON"))
           .when(~is_json_object(v), F.lit("not a JSON object")))
    for name, kind, required in fields:
        m = F.col(f"{prefix}{name}")
        check = {"string": is_json_string, "int": is_json_int32}[kind](m)
        if required:
            err = err.when(m.isNull(), F.lit(f"missing {name}"))
        err = err.when(m.isNotNull() & ~check, F.lit(f"{name} is not a JSON {kind}"))
    return err


def with_guitar(df: DataFrame, body: str, out: str) -> DataFrame:
    """Adds struct ``out`` = ``(valid, make, model, quantity, error)`` decoded from column ``body``.

    A guitar body is one JSON object with string ``make`` and ``model`` and an
    optional integer ``quantity`` that fits INT (0 when missing).
    """
    p = f"_{out}_"
    staged = parse_members(df, body, GUITAR_FIELDS, p)
    staged = staged.withColumn(f"{p}err", _record_error(body, GUITAR_FIELDS, p))
    ok = F.col(f"{p}err").isNull()
    return staged.withColumn(out, F.struct(
        ok.alias("valid"),
        F.when(ok, as_string(F.col(f"{p}make"))).alias("make"),
        F.when(ok, as_string(F.col(f"{p}model"))).alias("model"),
        F.when(ok, F.coalesce(as_long(F.col(f"{p}quantity")), F.lit(0).cast("bigint"))).alias("quantity"),
        F.col(f"{p}err").alias("error"))).drop(*[c for c in staged.columns if c.startswith(p)])


def with_player(df: DataFrame, body: str, out: str) -> DataFrame:
    """Adds struct ``out`` = ``(valid, nickname, character_class, level, error)`` decoded from column ``body``.

    A player body is one JSON object with string ``nickname`` and
    ``characterClass`` and an integer ``level`` that fits INT.
    """
    p = f"_{out}_"
    staged = parse_members(df, body, PLAYER_FIELDS, p)
    staged = staged.withColumn(f"{p}err", _record_error(body, PLAYER_FIELDS, p))
    ok = F.col(f"{p}err").isNull()
    return staged.withColumn(out, F.struct(
        ok.alias("valid"),
        F.when(ok, as_string(F.col(f"{p}nickname"))).alias("nickname"),
        F.when(ok, as_string(F.col(f"{p}characterClass"))).alias("character_class"),
        F.when(ok, as_long(F.col(f"{p}level")).cast("int")).alias("level"),
        F.col(f"{p}err").alias("error"))).drop(*[c for c in staged.columns if c.startswith(p)])


def decode_guitar(body: Column | str) -> Column:
    """Single-expression form of :func:`with_guitar`, for ad-hoc use on small inputs."""
    v = parse_json_value(body)
    err = F.when(_c(body).isNull(), F.lit("missing body")).otherwise(
        _field_errors(v, GUITAR_FIELDS))
    ok = err.isNull()
    return F.struct(
        ok.alias("valid"),
        F.when(ok, as_string(member(v, "make"))).alias("make"),
        F.when(ok, as_string(member(v, "model"))).alias("model"),
        F.when(ok, F.coalesce(as_long(member(v, "quantity")), F.lit(0).cast("bigint"))).alias("quantity"),
        err.alias("error"))


def guitar_json(make: Column | str, model: Column | str, quantity: Column | str) -> Column:
    """Compact ``{"make":..,"model":..,"quantity":..}``."""
    return F.to_json(F.struct(_c(make).alias("make"), _c(model).alias("model"),
                              _c(quantity).alias("quantity")))


def player_json(nickname: Column | str, character_class: Column | str, level: Column | str) -> Column:
    """Compact ``{"nickname":..,"characterClass":..,"level":..}``."""
    return F.to_json(F.struct(_c(nickname).alias("nickname"),
                              _c(character_class).alias("characterClass"),
                              _c(level).alias("level")))


# ------------------------------------------------------------------------ URIs

def uri_path(uri: Column | str) -> Column:
    """Everything before the first '?'."""
    return F.substring_index(_c(uri), "?", 1)


def uri_query(uri: Column | str) -> Column:
    """Everything after the first '?', or NULL when there is no '?'."""
    u = _c(uri)
    pos = F.instr(u, "?")
    return F.when(pos > 0, F.substr(u, pos + 1))


def _params(query: Column) -> Column:
    """Array of ``(k, v)``: each '&'-separated piece split at its first '=', both percent-decoded ('+' is a space)."""
    def pair(p: Column) -> Column:
        eq = F.instr(p, "=")
        raw_v = F.when(eq > 0, F.substr(p, eq + 1)).otherwise(F.lit(""))
        return F.struct(F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
                        F.try_url_decode(raw_v).alias("v"))
    pieces = F.filter(F.split(query, "&", -1), lambda p: p != "")
    return F.transform(pieces, pair)


def query_params(query: Column | str) -> Column:
    """The query as an array of decoded ``(k, v)`` pairs; compute it once and pass it to :func:`param`."""
    return _params(_c(query))


def has_param(params: Column | str, name: str) -> Column:
    """Whether the decoded pairs ``params`` (see :func:`query_params`) hold ``name``."""
    return F.coalesce(F.exists(_c(params), lambda kv: kv["k"] == name), F.lit(False))


def param(params: Column | str, name: str) -> Column:
    """Decoded value of the first ``name`` pair in ``params``; NULL when absent or undecodable."""
    matches = F.filter(_c(params), lambda kv: kv["k"] == name)
    return F.get(matches, 0)["v"]


def decode_segment(segment: Column) -> Column:
    """Percent-decode a path segment, where '+' stays a plus sign."""
    return F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def integer_text(text: Column) -> Column:
    """``text`` as BIGINT if it is an optional sign then ASCII digits that fit; else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
