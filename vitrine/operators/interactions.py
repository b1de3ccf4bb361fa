"""From typed feeds to the filtered interaction table.

The purchase "expansion" pairs every distinct (article, customer, day) key
with every purchase of the same pair on or after that day.  It is an
equi-join on (article_id, customer_id) with a range condition on the day:
the distinct keys are combined map-side before their shuffle, and the
output per pair is what the definition asks for (a pair with n_j purchases
on its j-th day yields sum(j * n_j) rows).  Different pairs of one busy
shopper or of the hot article land in different tasks, and a single hot
pair is split by adaptive skew handling of the inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import schemas as S

PAIR = ["article_id", "customer_id"]
KEY = ["article_id", "customer_id", "t_dat"]


def articles_with_images(articles: DataFrame, images: DataFrame) -> DataFrame:
    """Left join articles to images on article_id; ``s3_url`` first.

    Repeated rows on either side multiply; articles without an image keep a
    NULL URL and images of unknown articles drop out.
    """
    a, i = articles.alias("a"), images.alias("i")
    joined = a.join(i, F.col("a.article_id") == F.col("i.article_id"), "left")
    return joined.select(F.col("i.s3_url"), *[F.col(f"a.{c}") for c in S.ARTICLE_COLUMNS])


def distinct_purchases(tx: DataFrame) -> DataFrame:
    """Distinct (article_id, customer_id, t_dat); NULL parts compare equal."""
    return tx.select(*KEY).distinct()


def expand_transactions(tx: DataFrame, mode: str = "expand") -> DataFrame:
    """Purchase expansion or, with ``mode='unique'``, true de-duplication.

    ``expand``: each distinct key K joined (left) to every purchase R of
    the same pair with ``R.t_dat >= K.t_dat``; key from K, price and channel
    from R.  A key with a NULL part keeps one row with NULL price/channel.
    ``unique``: one row per key, the first purchase by (price, channel)
    ascending with NULLs last.

    The left join is stated as an inner join of the purchases with the
    complete keys plus one row per key with a NULL part (exactly the keys a
    left join leaves unmatched).  The inner form lets adaptive execution
    split a pair that holds a large share of all purchases over several
    tasks; the key side of one pair is at most its number of distinct days.
    """
    rows = tx.select(*S.EXPANDED_COLUMNS)
    if mode == "unique":
        return expand_unique(rows)
    if mode != "expand":
        raise ValueError(f"unknown expansion mode {mode!r}")
    return _expanded(distinct_purchases(rows), rows)


def expansion_growth(new: DataFrame, before: DataFrame) -> DataFrame:
    """The rows that ``new`` purchases add to the expansion of those ``before`` them.

    A new purchase meets all keys of its pair, an earlier one only the keys
    that are new.  Earlier purchases of other pairs take no part.
    """
    pairs = new.select(*PAIR).distinct()
    touched = before.join(pairs, [before[c].eqNullSafe(pairs[c]) for c in PAIR], "left_semi")
    rows = (new.select(*S.EXPANDED_COLUMNS, F.lit(True).alias("is_new"))
            .unionByName(touched.select(*S.EXPANDED_COLUMNS, F.lit(False).alias("is_new"))))
    keys = rows.groupBy(*KEY).agg(F.min("is_new").alias("is_new"))
    return _expanded(keys, rows, F.col("k.is_new") | F.col("r.is_new"), F.col("is_new"))


def _expanded(keys: DataFrame, rows: DataFrame, pair_wanted: Column | None = None,
              key_wanted: Column | None = None) -> DataFrame:
    """Complete keys (``k``) with their purchases (``r``), and the other keys alone; of both, those wanted."""
    complete = F.col("article_id").isNotNull() & F.col("customer_id").isNotNull() \
        & F.col("t_dat").isNotNull()
    k, r = keys.where(complete).alias("k"), rows.where(complete).alias("r")
    cond = ((F.col("k.article_id") == F.col("r.article_id"))
            & (F.col("k.customer_id") == F.col("r.customer_id"))
            & (F.col("r.t_dat") >= F.col("k.t_dat")))
    if pair_wanted is not None:
        cond = cond & pair_wanted
    matched = r.join(k, cond, "inner").select(
        F.col("k.article_id"), F.col("k.customer_id"), F.col("r.price"),
        F.col("r.sales_channel_id"), F.col("k.t_dat"))
    lonely = ~complete if key_wanted is None else ~complete & key_wanted
    unmatched = keys.where(lonely).select(
        "article_id", "customer_id", F.lit(None).cast(S.PRICE_TYPE).alias("price"),
        F.lit(None).cast("int").alias("sales_channel_id"), "t_dat")
    return matched.unionByName(unmatched)


def _nulls_last_key(cols: list[str]) -> list[Column]:
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    return out


def expand_unique(tx: DataFrame) -> DataFrame:
    """One row per (article, customer, day): the first by price then channel.

    A ``min`` over a NULLs-last struct is a partial aggregate, so a key
    repeated millions of times is combined map-side before the shuffle.
    """
    first = F.min(F.struct(*_nulls_last_key(["price", "sales_channel_id"]))).alias("_first")
    picked = tx.groupBy(*KEY).agg(first)
    return picked.select("article_id", "customer_id", F.col("_first.price").alias("price"),
                         F.col("_first.sales_channel_id").alias("sales_channel_id"), "t_dat")


def enrich_transactions(expanded: DataFrame, article_meta: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Inner star join to the 24-column interaction table.

    Unmatched or NULL keys drop out; repeated dimension rows multiply.  The
    join strategy is left to adaptive execution, which broadcasts a side only
    when its measured size is under the broadcast threshold.  Customers come
    first: they are the first too many to broadcast, and so the purchases are
    shuffled before the many article columns are added.
    """
    e, a, c = expanded.alias("e"), article_meta.alias("a"), customers.alias("c")
    joined = (e.join(c, F.col("e.customer_id") == F.col("c.customer_id"), "inner")
               .join(a, F.col("e.article_id") == F.col("a.article_id"), "inner"))
    return joined.select(*[F.col(f"a.{x}") for x in S.ARTICLE_METADATA_COLUMNS],
                         *[F.col(f"c.{x}") for x in S.CUSTOMER_COLUMNS],
                         F.col("e.price"), F.col("e.sales_channel_id"), F.col("e.t_dat"))


def before_cutoff(df: DataFrame, cutoff: str = "2020-09-08") -> DataFrame:
    """Rows with ``t_dat`` strictly before ``cutoff``; NULL days excluded."""
    return df.where(F.col("t_dat") < F.lit(cutoff).cast("date"))


def frequent_customers(interactions: DataFrame, cutoff: str = "2020-09-08",
                       min_count: int = 5) -> DataFrame:
    """Customers with at least ``min_count`` rows dated before ``cutoff``."""
    counts = (before_cutoff(interactions, cutoff).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("user_interactions")))
    return counts.where(F.col("user_interactions") >= min_count)


def frequent_profiles(expanded: DataFrame, article_meta: DataFrame, customers: DataFrame,
                      cutoff: str = "2020-09-08", min_count: int = 5) -> DataFrame:
    """The rows of ``customers`` that ``frequent_customers`` keeps, found without the interaction table.

    A purchase gives one interaction row for each pair of its article's and its
    customer's rows, so counting those takes no join of the purchases with
    customers: they are combined by customer before they are shuffled.
    """
    articles = article_meta.groupBy("article_id").agg(F.count(F.lit(1)).alias("_articles"))
    profiles = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_profiles"))
    bought = (before_cutoff(expanded, cutoff).join(articles, "article_id").groupBy("customer_id")
              .agg(F.sum("_articles").alias("_bought")))
    frequent = bought.join(profiles, "customer_id").where(F.col("_bought") * F.col("_profiles") >= min_count)
    return customers.join(frequent, "customer_id", "left_semi")


def keep_frequent_customers(expanded: DataFrame, article_meta: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every interaction row, whatever its date, of the customers in ``profiles`` (see ``frequent_profiles``).

    The others drop out in the join that builds the rows, so the wide rows are
    never shuffled.
    """
    return enrich_transactions(expanded, article_meta, profiles).select(*S.INTERACTION_COLUMNS)
