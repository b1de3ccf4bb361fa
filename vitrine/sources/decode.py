"""Decoders from all-string feed fields to typed tables, with rejects.

Every decoder takes a DataFrame of *raw fields* (string columns named as the
target table declares them, plus ``raw``: the message text kept for the
rejects output) and returns one DataFrame holding the typed columns, the raw
message and ``reason`` (NULL for an accepted row).  ``split_outcomes`` then
separates accepted rows from rejects; ``store_outcomes`` does the same in one
pass over the input by writing both to one folder partitioned by outcome.

Raw fields come either straight from feed rows (``feed_fields``) or from JSON
messages of a topic (``message_fields``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import schemas as S
from vitrine.functions.parsing import parse_date, parse_decimal, parse_double, parse_int
from vitrine.functions.scalars import image_url
from vitrine.session import write_folders

OUTCOME = "outcome"
ACCEPTED, REJECTED = "accepted", "rejected"
NOT_AN_OBJECT = "message is not a JSON object"


def feed_fields(feed: DataFrame, names: list[str], case_insensitive: bool = False) -> DataFrame:
    """Raw fields of feed rows exactly as their topic messages carry them.

    Publishing sends every column as a string and NULL as ``''``, so the
    fields are the row's values with NULL read as ``''``; a declared field
    the feed lacks is a missing key (NULL).  ``raw`` is the message text.
    This decodes the same values as ``message_fields`` over the published
    messages without encoding and parsing JSON for every row.
    """
    sent = {c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in feed.columns}
    lookup = {c.lower() if case_insensitive else c: c for c in feed.columns}
    cols = []
    for n in names:
        src = lookup.get(n)
        cols.append((sent[src] if src else F.lit(None).cast("string")).alias(n))
    raw = F.to_json(F.struct(*[v.alias(c) for c, v in sent.items()]))
    return feed.select(*cols, raw.alias("raw"), F.lit(None).cast("string").alias("_parse_error"))


def message_fields(messages: DataFrame, names: list[str], case_insensitive: bool = False,
                   value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Raw fields decoded from JSON object messages.

    With ``case_insensitive`` the keys are matched without regard to case
    (``Active`` is ``active``); otherwise keys must match exactly.  A message
    that is not a JSON object gets ``_parse_error``.
    """
    keep = keep or []
    value = F.col(value_col).cast("string")
    # Read as the only element of an array: text after the object, a second
    # object or single quotes then make the whole message unreadable.
    strict = {"allowSingleQuotes": "false"}
    only = F.concat(F.lit("["), value, F.lit("]"))

    ddl = ", ".join(f"`{n}`: string" for n in names)
    element = "map<string,string>" if case_insensitive else f"struct<{ddl}>"
    # A column of its own, so that each message is parsed once and not for every field.
    messages = messages.select(*keep, value.alias("_raw"), F.from_json(only, f"array<{element}>", strict).alias("_items"))
    parsed = F.when(F.size("_items") == 1, F.get("_items", F.lit(0)))
    is_object = parsed.isNotNull()

    if case_insensitive:
        entries = F.map_entries(parsed)

        def field(n: str) -> Column:
            hit = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(n))
            return F.try_element_at(hit, F.lit(1))["value"]
        fields = [field(n).alias(n) for n in names]
    else:
        fields = [parsed[n].alias(n) for n in names]
    return messages.select(
        *[F.col(k) for k in keep], *fields, F.col("_raw").alias("raw"),
        F.when(~is_object | is_object.isNull(), F.lit(NOT_AN_OBJECT)).alias("_parse_error"))


def _with_reason(df: DataFrame, typed: dict[str, Column], errors: list[tuple[Column, str]],
                 order: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    reasons = [F.col("_parse_error")] + [F.when(bad, F.lit(msg)) for bad, msg in errors]
    reason = F.concat_ws("; ", *reasons)
    out = df.select(*[F.col(k) for k in keep], *[typed[c].alias(c) for c in order],
                    "raw", F.when(reason != "", reason).alias("reason"))
    return out


def decode_articles(fields: DataFrame) -> DataFrame:
    """Typed articles: eleven integer columns, two strings copied unchanged.

    An integer field that is ``''`` or not a whole number in int range
    rejects the row; NULL stays NULL.
    """
    typed, errors = {}, []
    for c in S.ARTICLE_COLUMNS:
        if c in S.ARTICLE_STRING_COLUMNS:
            typed[c] = F.col(c)
        else:
            value, bad = parse_int(F.col(c))
            typed[c] = value
            errors.append((bad, f"{c} is not a whole number"))
    return _with_reason(fields, typed, errors, S.ARTICLE_COLUMNS)


def decode_customers(fields: DataFrame) -> DataFrame:
    """Typed customers: ``active``, ``fn`` and ``age`` as doubles, blanks 0.0.

    Number text may carry surrounding white space; other text rejects the row.
    The four string fields are copied unchanged.
    """
    typed, errors = {}, []
    for c in S.CUSTOMER_COLUMNS:
        if c in S.CUSTOMER_NUMERIC_COLUMNS:
            value, bad = parse_double(F.col(c))
            blank = F.col(c).isNull() | (F.col(c) == "")
            typed[c] = F.when(blank, F.lit(0.0)).otherwise(value)
            errors.append((~blank & bad, f"{c} is not a number"))
        else:
            typed[c] = F.col(c)
    return _with_reason(fields, typed, errors, S.CUSTOMER_COLUMNS)


def decode_images(fields: DataFrame, base_url: str) -> DataFrame:
    """Typed images: integer id and a URL built from the raw id text.

    The announced link is ignored.  An id that is not a whole number rejects
    the row; a NULL id gives NULL in both columns.
    """
    value, bad = parse_int(F.col("article_id"))
    typed = {"article_id": value, "s3_url": image_url(F.col("article_id"), base_url)}
    return _with_reason(fields, typed, [(bad, "article_id is not a whole number")],
                        S.IMAGE_COLUMNS)


def decode_purchases(fields: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed purchases with the columns of ``keep``, by default ``msg_offset``.

    ``t_dat`` must be a yyyy-MM-dd date, ids whole numbers in int range and
    ``price`` a finite decimal kept to 20 places; present but unreadable
    values reject the message, missing ones give NULL.
    """
    t_dat, bad_date = parse_date(F.col("t_dat"))
    article, bad_article = parse_int(F.col("article_id"))
    price, bad_price = parse_decimal(F.col("price"), S.PRICE_TYPE)
    channel, bad_channel = parse_int(F.col("sales_channel_id"))
    typed = {"t_dat": t_dat, "customer_id": F.col("customer_id"), "article_id": article,
             "price": price, "sales_channel_id": channel}
    errors = [(bad_date, "t_dat is not a yyyy-MM-dd date"),
              (bad_article, "article_id is not a whole number"),
              (bad_price, "price is not a finite decimal"),
              (bad_channel, "sales_channel_id is not a whole number")]
    return _with_reason(fields, typed, errors, S.TRANSACTION_COLUMNS, keep=keep or ["msg_offset"])


def split_outcomes(decoded: DataFrame, keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted table, rejects) of a decoded frame, without writing."""
    keys = keys or []
    typed_cols = [c for c in decoded.columns if c not in ("raw", "reason")]
    table = decoded.where(F.col("reason").isNull()).select(*typed_cols)
    rejects = decoded.where(F.col("reason").isNotNull()).select(*keys, "raw", "reason")
    return table, rejects


def store_outcomes(decoded: DataFrame, path: str, keys: list[str] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows and rejects in one pass, partitioned by outcome.

    Returns the stored table (``outcome=accepted``) and rejects
    (``outcome=rejected``), each read back from storage.
    """
    keys = keys or []
    staged = decoded.withColumn(
        OUTCOME, F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
    typed_cols = [c for c in decoded.columns if c not in ("raw", "reason")]
    staged = staged.select(
        *typed_cols,
        F.when(F.col(OUTCOME) == REJECTED, F.col("raw")).alias("raw"),
        "reason", OUTCOME)
    write_folders(staged, path, OUTCOME)
    spark = decoded.sparkSession
    stored = spark.read.schema(staged.schema).parquet(path)
    table = stored.where(F.col(OUTCOME) == ACCEPTED).select(*typed_cols)
    rejects = stored.where(F.col(OUTCOME) == REJECTED).select(*keys, "raw", "reason")
    return table, rejects
