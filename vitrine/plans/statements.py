"""SQL statements (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the source tables, registered
as views under their own names (``article_feed``, ``purchase_messages``,
...).  The test suite runs these in DuckDB and compares them with the Spark
jobs.  Constants are assembled from shared common-table expressions so that
every chained job is stated from the raw tables.
"""

from __future__ import annotations

# Unicode White_Space characters (tab to carriage return, NEL, separators).
_WS = r"[\t-\r\x{85}\p{Z}]"
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
BASE_URL = "https://img.example/"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_strip(x)}, '[+-]?[0-9]+') THEN TRY_CAST({_strip(x)} AS INTEGER) END)"


def _int_ok(x: str) -> str:
    return f"({x} IS NULL OR {_int(x)} IS NOT NULL)"


def _dbl(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_strip(x)}, '{_DEC}') THEN TRY_CAST({_strip(x)} AS DOUBLE) END)"


def _blank0(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN 0.0::DOUBLE ELSE {_dbl(x)} END)"


_ART_INT = ["article_id", "product_code", "product_type_no", "graphical_appearance_no",
            "colour_group_code", "perceived_colour_value_id", "perceived_colour_master_id",
            "department_no", "index_group_no", "section_no", "garment_group_no"]
_ART = ["article_id", "product_code", "product_type_no", "product_group_name",
        "graphical_appearance_no", "colour_group_code", "perceived_colour_value_id",
        "perceived_colour_master_id", "department_no", "index_code", "index_group_no",
        "section_no", "garment_group_no"]
_CUS = ["active", "fn", "age", "club_member_status", "customer_id", "fashion_news_frequency",
        "postal_code"]


def _published(table: str, cols: list[str]) -> str:
    """The feed as its topic carries it: every declared field a string, NULL sent as ''."""
    return "(SELECT " + ", ".join(f"coalesce({c}, '') AS {c}" for c in cols) + f" FROM {table})"


TYPED_ARTICLES_CTE = (
    "typed_articles AS (SELECT "
    + ", ".join(f"{_int(c)} AS {c}" if c in _ART_INT else c for c in _ART)
    + " FROM " + _published("article_feed", _ART) + " WHERE " + " AND ".join(_int_ok(c) for c in _ART_INT) + ")")

TYPED_CUSTOMERS_CTE = (
    "typed_customers AS (SELECT "
    + ", ".join(f"{_blank0(c)} AS {c}" if c in ("active", "fn", "age") else c for c in _CUS)
    + " FROM " + _published("customer_feed", _CUS) + " WHERE "
    + " AND ".join(f"{_blank0(c)} IS NOT NULL" for c in ("active", "fn", "age")) + ")")

TYPED_IMAGES_CTE = (
    f"typed_images AS (SELECT {_int('article_id')} AS article_id, "
    f"'{BASE_URL}' || article_id || '.jpg' AS s3_url FROM {_published('image_feed', ['article_id'])} "
    f"WHERE {_int_ok('article_id')})")

_MSG_FIELDS = ", ".join(f"value->>'{k}' AS {k}" for k in
                        ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"])
_PRICE = (f"(CASE WHEN regexp_full_match({_strip('price')}, '{_DEC}') "
          f"THEN TRY_CAST({_strip('price')} AS DECIMAL(38,20)) END)")
_DATE = "(CASE WHEN regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_dat AS DATE) END)"

TYPED_TRANSACTIONS_CTE = (
    "msgs AS (SELECT DISTINCT msg_offset, value FROM purchase_messages), "
    "objs AS (SELECT msg_offset, value FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'), "
    f"fields AS (SELECT msg_offset, {_MSG_FIELDS} FROM objs), "
    f"typed_transactions AS (SELECT msg_offset, {_DATE} AS t_dat, customer_id, "
    f"{_int('article_id')} AS article_id, {_PRICE} AS price, "
    f"{_int('sales_channel_id')} AS sales_channel_id FROM fields "
    f"WHERE (t_dat IS NULL OR {_DATE} IS NOT NULL) AND {_int_ok('article_id')} "
    f"AND (price IS NULL OR {_PRICE} IS NOT NULL) AND {_int_ok('sales_channel_id')})")

# Quarantined purchase messages: each offset once, with every reason it fails.
REJECTED_TRANSACTIONS_SQL = (
    "WITH msgs AS (SELECT DISTINCT msg_offset, value FROM purchase_messages), "
    "objs AS (SELECT msg_offset, value FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'), "
    f"obj_fields AS (SELECT msg_offset, {_MSG_FIELDS} FROM objs), "
    "fields AS (SELECT m.msg_offset, m.value, f.msg_offset IS NOT NULL AS is_obj, f.t_dat, f.customer_id, "
    "f.article_id, f.price, f.sales_channel_id FROM msgs m LEFT JOIN obj_fields f "
    "ON m.msg_offset = f.msg_offset), "
    "reasons AS (SELECT msg_offset, value AS raw, concat_ws('; ', "
    "CASE WHEN NOT is_obj THEN 'message is not a JSON object' END, "
    f"CASE WHEN t_dat IS NOT NULL AND {_DATE} IS NULL THEN 't_dat is not a yyyy-MM-dd date' END, "
    f"CASE WHEN NOT {_int_ok('article_id')} THEN 'article_id is not a whole number' END, "
    f"CASE WHEN price IS NOT NULL AND {_PRICE} IS NULL THEN 'price is not a finite decimal' END, "
    f"CASE WHEN NOT {_int_ok('sales_channel_id')} THEN 'sales_channel_id is not a whole number' END"
    ") AS reason FROM fields) "
    "SELECT msg_offset, raw, reason FROM reasons WHERE reason <> ''")

ARTICLE_METADATA_CTE = (
    "article_metadata AS (SELECT i.s3_url, " + ", ".join(f"a.{c}" for c in _ART)
    + " FROM typed_articles a LEFT JOIN typed_images i ON a.article_id = i.article_id)")

EXPANDED_CTE = (
    "purchase_keys AS (SELECT DISTINCT article_id, customer_id, t_dat FROM typed_transactions), "
    "expanded AS (SELECT k.article_id, k.customer_id, r.price, r.sales_channel_id, k.t_dat "
    "FROM purchase_keys k LEFT JOIN typed_transactions r ON k.article_id = r.article_id "
    "AND k.customer_id = r.customer_id AND r.t_dat >= k.t_dat)")

_INTERACTION_COLS = (["s3_url"] + _ART + _CUS + ["price", "sales_channel_id", "t_dat"])

INTERACTIONS_CTE = (
    "interactions AS (SELECT a.s3_url, " + ", ".join(f"a.{c}" for c in _ART) + ", "
    + ", ".join(f"c.{c}" for c in _CUS) + ", e.price, e.sales_channel_id, e.t_dat "
    "FROM expanded e JOIN article_metadata a ON e.article_id = a.article_id "
    "JOIN typed_customers c ON e.customer_id = c.customer_id)")

FREQUENT_CTE = (
    "frequent AS (SELECT customer_id, count(*) AS user_interactions FROM interactions "
    "WHERE t_dat < DATE '2020-09-08' GROUP BY customer_id HAVING count(*) >= 5), "
    "filtered AS (SELECT * FROM interactions WHERE customer_id IN (SELECT customer_id FROM frequent))")

_EXTRACT_COLS = _ART + _CUS + ["price", "sales_channel_id", "t_dat", "s3_url"]

LABELLED_CTE = (
    "extract AS (SELECT " + ", ".join("CAST(t_dat AS TIMESTAMP) AS t_dat" if c == "t_dat" else c
                                      for c in _EXTRACT_COLS) + " FROM filtered), "
    "labelled AS (SELECT *, CASE WHEN t_dat < TIMESTAMP '2018-09-28' THEN 'train' "
    "WHEN t_dat < TIMESTAMP '2018-09-29' THEN 'valid' ELSE 'test' END AS split "
    "FROM extract WHERE t_dat IS NOT NULL)")


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


_TYPED = (TYPED_ARTICLES_CTE, TYPED_CUSTOMERS_CTE, TYPED_IMAGES_CTE, TYPED_TRANSACTIONS_CTE)
_CHAIN = _TYPED + (ARTICLE_METADATA_CTE, EXPANDED_CTE, INTERACTIONS_CTE, FREQUENT_CTE)
_LAB = _CHAIN + (LABELLED_CTE,)

TYPED_ARTICLES_SQL = _with(TYPED_ARTICLES_CTE) + "SELECT * FROM typed_articles"
TYPED_CUSTOMERS_SQL = _with(TYPED_CUSTOMERS_CTE) + "SELECT * FROM typed_customers"
TYPED_IMAGES_SQL = _with(TYPED_IMAGES_CTE) + "SELECT * FROM typed_images"
TYPED_TRANSACTIONS_SQL = _with(TYPED_TRANSACTIONS_CTE) + "SELECT * FROM typed_transactions"
ARTICLE_METADATA_SQL = _with(*_TYPED, ARTICLE_METADATA_CTE) + "SELECT * FROM article_metadata"
PURCHASE_KEYS_SQL = (_with(TYPED_TRANSACTIONS_CTE)
                     + "SELECT DISTINCT article_id, customer_id, t_dat FROM typed_transactions")
EXPANDED_SQL = _with(TYPED_TRANSACTIONS_CTE, EXPANDED_CTE) + "SELECT * FROM expanded"
EXPANDED_UNIQUE_SQL = (
    _with(TYPED_TRANSACTIONS_CTE)
    + "SELECT article_id, customer_id, price, sales_channel_id, t_dat FROM ("
      "SELECT *, row_number() OVER (PARTITION BY article_id, customer_id, t_dat "
      "ORDER BY price ASC NULLS LAST, sales_channel_id ASC NULLS LAST) AS r FROM typed_transactions) "
      "WHERE r = 1")
INTERACTIONS_SQL = _with(*_CHAIN[:-1]) + "SELECT * FROM interactions"
FREQUENT_CUSTOMERS_SQL = _with(*_CHAIN) + "SELECT * FROM frequent"
FILTERED_INTERACTIONS_SQL = _with(*_CHAIN) + "SELECT * FROM filtered"
BEFORE_CUTOFF_SQL = _with(*_CHAIN[:-1]) + "SELECT * FROM interactions WHERE t_dat < DATE '2020-09-08'"
TRAINING_EXTRACT_SQL = _with(*_LAB) + "SELECT * FROM extract"
LABELLED_SQL = _with(*_LAB) + "SELECT * FROM labelled"
VALID_SPLIT_SQL = _with(*_LAB) + "SELECT * FROM labelled WHERE split = 'valid'"
SPLIT_COUNTS_SQL = (
    _with(*_LAB) + "SELECT s.split, count(l.split)::BIGINT AS rows FROM "
    "(VALUES ('train'), ('valid'), ('test')) s(split) LEFT JOIN labelled l ON l.split = s.split "
    "GROUP BY s.split")

_ORDER = ("t_dat ASC NULLS LAST, customer_id ASC NULLS LAST, article_id ASC NULLS LAST, "
          "price ASC NULLS LAST, sales_channel_id ASC NULLS LAST")
PURCHASES_BY_DATE_SQL = (
    _with(TYPED_TRANSACTIONS_CTE)
    + f"SELECT row_number() OVER (ORDER BY {_ORDER})::BIGINT AS pos, t_dat, customer_id, article_id, "
      "price, sales_channel_id FROM typed_transactions")
PURCHASE_KEY_ORDER_SQL = (
    _with(TYPED_TRANSACTIONS_CTE, EXPANDED_CTE)
    + "SELECT row_number() OVER (ORDER BY article_id ASC NULLS LAST, customer_id ASC NULLS LAST, "
      "t_dat ASC NULLS LAST, price ASC NULLS LAST, sales_channel_id ASC NULLS LAST)::BIGINT AS pos, "
      "article_id, customer_id, t_dat, price, sales_channel_id FROM expanded")
DATE_TO_UTC_SQL = (
    _with(TYPED_TRANSACTIONS_CTE)
    + "SELECT DISTINCT t_dat, CAST(t_dat AS TIMESTAMP) AS utc_midnight FROM typed_transactions "
      "WHERE t_dat IS NOT NULL")
AGE_BUCKETS_SQL = (
    _with(TYPED_CUSTOMERS_CTE)
    + "SELECT customer_id, age, CAST(CASE WHEN coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0) < 0 THEN 0 "
      "ELSE least(floor(least(coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0), 100) / 5) + 1, 20) END "
      "AS INTEGER) AS age_bucket FROM typed_customers")
PURCHASE_DATE_PARTS_SQL = (
    _with(*_LAB) + "SELECT customer_id, t_dat, CAST(month(t_dat) AS INTEGER) AS purchase_month, "
    "CAST(year(t_dat) AS INTEGER) AS purchase_year FROM extract")
BLANK_TO_ZERO_SQL = (
    "SELECT customer_id, " + _blank0("Active") + " AS active, " + _blank0("FN") + " AS fn, "
    + _blank0("age") + " AS age FROM customer_feed")
IMAGE_URL_SQL = f"SELECT article_id, '{BASE_URL}' || article_id || '.jpg' AS image_url FROM image_feed"
IMAGE_TAG_SQL = (_with(TYPED_IMAGES_CTE)
                 + "SELECT article_id, '<img src=\"' || s3_url || '\" height=\"100\">' AS image_tag FROM typed_images")
NORMALIZE_QUERY_SQL = (
    f"SELECT request_id, lower(regexp_replace(query_text, '^{_WS}+|{_WS}+$', '', 'g')) AS query_norm, "
    f"coalesce(lower(regexp_replace(query_text, '^{_WS}+|{_WS}+$', '', 'g')) = '', true) AS is_blank "
    "FROM search_requests")
L2_NORMALIZE_SQL = (
    "SELECT vec_id, CASE WHEN embedding IS NULL OR len(embedding) = 0 OR list_has_any(embedding, [NULL]) "
    "OR list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) IS NULL "
    "OR list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) = 0 THEN NULL "
    "ELSE list_transform(embedding, lambda x: CAST(x::DOUBLE / sqrt(list_sum(list_transform(embedding, "
    "lambda y: y::DOUBLE * y::DOUBLE))) AS FLOAT)) END AS unit FROM embeddings")
DOT_PRODUCT_SQL = (
    "WITH n AS (SELECT vec_id, embedding, row_number() OVER (ORDER BY vec_id) AS pos, "
    "count(*) OVER () AS cnt FROM embeddings) "
    "SELECT a.vec_id, b.vec_id AS other_id, CASE WHEN len(a.embedding) = len(b.embedding) THEN "
    "list_reduce(list_prepend(0.0::DOUBLE, list_transform(list_zip(a.embedding, b.embedding), "
    "lambda z: z[1]::DOUBLE * z[2]::DOUBLE)), lambda acc, v: acc + v) END AS dot "
    "FROM n a JOIN n b ON b.pos = CASE WHEN a.pos = a.cnt THEN 1 ELSE a.pos + 1 END")
SELECT_BEST_RUN_SQL = (
    "SELECT run_id, grid_index, params_json, metric_value, model_path FROM ("
    "SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY metric_value DESC, grid_index ASC) AS r "
    "FROM model_runs WHERE lower(status) = 'completed' AND metric_name = 'recall_at_10' "
    "AND metric_value IS NOT NULL AND NOT isnan(metric_value)) WHERE r = 1")
LATEST_RUN_SQL = (
    "SELECT run_id, started_at FROM (SELECT run_id, min(started_at) AS started_at, "
    "bool_and(lower(status) = 'completed') AS ok, bool_and(flow_name = 'RecsysFlow') AS fl "
    "FROM model_runs GROUP BY run_id) WHERE ok AND fl ORDER BY started_at DESC, run_id DESC LIMIT 1")
ITEM_MEAN_PRICE_SQL = (
    _with(*_LAB) + "SELECT article_id, avg(price::DOUBLE) AS mean_price FROM labelled "
    "WHERE article_id IS NOT NULL GROUP BY article_id")
def _std_price_cte(fit_rows: str = "labelled") -> str:
    """Standardized item prices with means and moments over ``fit_rows``."""
    return (
        f"mp AS (SELECT article_id, avg(price::DOUBLE) AS mean_price FROM {fit_rows} "
        "WHERE article_id IS NOT NULL GROUP BY article_id), "
        f"rm AS (SELECT l.article_id, coalesce(mp.mean_price, 0.0) AS m FROM {fit_rows} l "
        "LEFT JOIN mp ON l.article_id = mp.article_id), "
        "mom AS (SELECT avg(m) AS mu, stddev_samp(m) AS sd FROM rm), "
        "std_price AS (SELECT DISTINCT rm.article_id, CASE WHEN mom.sd IS NULL OR mom.sd = 0 THEN 0.0 "
        "ELSE (rm.m - mom.mu) / mom.sd END AS avg_price FROM rm, mom WHERE rm.article_id IS NOT NULL)")


STANDARDIZED_PRICE_CTE = _std_price_cte()
STANDARDIZED_PRICE_SQL = _with(*_LAB, STANDARDIZED_PRICE_CTE) + "SELECT * FROM std_price"

_USER = ["customer_id", "fn", "active", "club_member_status", "fashion_news_frequency",
         "postal_code", "age", "purchase_month", "purchase_year"]
_FEATS = _USER + _ART
_STRINGS = {"customer_id", "club_member_status", "fashion_news_frequency", "postal_code",
            "product_group_name", "index_code"}
CONTEXT_CTE = (
    "ctx AS (SELECT * REPLACE (CAST(CASE WHEN coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0) < 0 "
    "THEN 0 ELSE least(floor(least(coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0), 100) / 5) + 1, 20) "
    "END AS INTEGER) AS age), CAST(month(t_dat) AS INTEGER) AS purchase_month, "
    "CAST(year(t_dat) AS INTEGER) AS purchase_year FROM labelled)")
def _vocab_cte(fit_filter: str = "TRUE") -> str:
    """Vocabularies of the 22 features over the context rows passing ``fit_filter``."""
    return (
        "cells AS (" + " UNION ALL ".join(
            f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value, "
            + ("NULL::DOUBLE AS num, CAST(" + f + " AS VARCHAR) AS str" if f in _STRINGS
               else f"CAST({f} AS DOUBLE) AS num, NULL::VARCHAR AS str")
            + f" FROM ctx WHERE ({fit_filter}) AND {f} IS NOT NULL" for f in _FEATS) + "), "
        "vc AS (SELECT feature, value, num, str, count(*) AS cnt FROM cells GROUP BY ALL), "
        "vocab AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY cnt DESC, "
        "num ASC NULLS LAST, str ASC NULLS LAST)::BIGINT AS id, cnt::BIGINT AS count FROM vc)")


VOCAB_CTE = _vocab_cte()
CATEGORIFY_FIT_SQL = _with(*_LAB, CONTEXT_CTE, VOCAB_CTE) + "SELECT * FROM vocab"
ENCODED_CTE = (
    "encoded AS (SELECT " + ", ".join(
        f"coalesce((SELECT v.id FROM vocab v WHERE v.feature = '{f}' AND v.value = CAST(ctx.{f} AS VARCHAR)), 0)"
        f"::BIGINT AS {f}" for f in _FEATS)
    + ", ctx.split, coalesce(sp.avg_price, 0.0) AS avg_price FROM ctx "
      "LEFT JOIN std_price sp ON ctx.article_id = sp.article_id)")
_ENC = _LAB + (STANDARDIZED_PRICE_CTE, CONTEXT_CTE, VOCAB_CTE, ENCODED_CTE)
CATEGORIFY_APPLY_SQL = _with(*_ENC) + "SELECT " + ", ".join(_FEATS) + ", split FROM encoded"
USER_FEATURES_SQL = _with(*_ENC) + "SELECT " + ", ".join(_USER) + ", split FROM encoded"
ITEM_FEATURES_SQL = _with(*_ENC) + "SELECT " + ", ".join(_ART) + ", avg_price, split FROM encoded"
FEATURE_WORKFLOW_SQL = _with(*_ENC) + "SELECT split, " + ", ".join(_FEATS) + ", avg_price FROM encoded"
# The same job with vocabularies and price moments fitted on the train split only.
FEATURE_WORKFLOW_TRAIN_FIT_SQL = (
    _with(*_LAB, "train_rows AS (SELECT * FROM labelled WHERE split = 'train')",
          _std_price_cte("train_rows"), CONTEXT_CTE, _vocab_cte("split = 'train'"), ENCODED_CTE)
    + "SELECT split, " + ", ".join(_FEATS) + ", avg_price FROM encoded")
USER_TOWER_COLUMNS_SQL = _with(*_ENC) + "SELECT " + ", ".join(_USER) + " FROM encoded"
DECODED_IDS_SQL = (
    _with(*_ENC) + "SELECT (SELECT v.value FROM vocab v WHERE v.feature = 'customer_id' "
    "AND v.id = e.customer_id) AS user_id, (SELECT v.value FROM vocab v WHERE v.feature = 'article_id' "
    "AND v.id = e.article_id) AS target, split FROM encoded e")

_DOT = ("list_reduce(list_prepend(0.0::DOUBLE, list_transform(list_zip(q.embedding, c.embedding), "
        "lambda z: z[1]::DOUBLE * z[2]::DOUBLE)), lambda acc, v: acc + v)")
_VALID_EMB = ("ev AS (SELECT * FROM embeddings WHERE embedding IS NOT NULL AND NOT list_has_any(embedding, [NULL]) "
              "AND len(embedding) = (SELECT d FROM (SELECT len(embedding) AS d, count(*) AS n FROM embeddings "
              "WHERE embedding IS NOT NULL GROUP BY 1 ORDER BY n DESC, d ASC LIMIT 1)))")
TOPK_EMBEDDINGS_SQL = (
    f"WITH {_VALID_EMB}, s AS (SELECT q.vec_id AS query_id, c.vec_id AS item_id, {_DOT} AS score "
    "FROM ev q, ev c), r AS (SELECT *, row_number() OVER (PARTITION BY query_id "
    "ORDER BY round(score, 12) DESC, item_id ASC) AS rank FROM s) "
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 10")
_LABEL_RANKS = (
    f"WITH {_VALID_EMB}, lab AS (SELECT vec_id, label, row_number() OVER (PARTITION BY label ORDER BY vec_id) AS p, "
    "count(*) OVER (PARTITION BY label) AS n FROM embeddings WHERE label IS NOT NULL), "
    "tgt AS (SELECT a.vec_id, b.vec_id AS tid FROM lab a JOIN lab b ON a.label = b.label AND a.n > 1 "
    "AND b.p = CASE WHEN a.p = a.n THEN 1 ELSE a.p + 1 END), "
    f"sc AS (SELECT q.vec_id AS qid, c.vec_id AS cid, round({_DOT}, 12) AS s FROM ev q, ev c WHERE q.vec_id <> c.vec_id), "
    "tsc AS (SELECT t.vec_id AS qid, t.tid, sc.s AS ts FROM tgt t JOIN sc ON sc.qid = t.vec_id AND sc.cid = t.tid), "
    "rk AS (SELECT tsc.qid, 1 + count(*) FILTER (WHERE sc.cid <> tsc.tid AND (sc.s > tsc.ts OR "
    "(sc.s = tsc.ts AND sc.cid < tsc.tid))) AS rank FROM tsc JOIN sc ON sc.qid = tsc.qid GROUP BY tsc.qid), "
    "allq AS (SELECT e.vec_id, rk.rank FROM embeddings e LEFT JOIN rk ON rk.qid = e.vec_id) ")
RECALL_AT_10_SQL = (_LABEL_RANKS + "SELECT 10 AS k, count(*)::BIGINT AS queries, "
                    "avg(CASE WHEN rank <= 10 THEN 1.0 ELSE 0.0 END)::DOUBLE AS recall FROM allq")
NDCG_AT_10_SQL = (_LABEL_RANKS + "SELECT 10 AS k, count(*)::BIGINT AS queries, "
                  "avg(CASE WHEN rank <= 10 THEN 1.0 / log2(rank + 1) ELSE 0.0 END)::DOUBLE AS ndcg FROM allq")

# Popularity stand-in predictions and the inspection tables built on them.
STAND_IN_CTE = (
    "pop AS (SELECT article_id, count(*) AS c FROM labelled WHERE split = 'train' AND article_id IS NOT NULL "
    "GROUP BY article_id ORDER BY c DESC, article_id ASC LIMIT 10), "
    "top_items AS (SELECT list(CAST(article_id AS VARCHAR) ORDER BY c DESC, article_id ASC) AS items FROM pop), "
    f"test_rows AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS rn FROM labelled WHERE split = 'test'), "
    "preds AS (SELECT t.rn, t.customer_id AS user_id, coalesce(ti.items, []::VARCHAR[]) AS items, "
    "CAST(t.article_id AS VARCHAR) AS target FROM test_rows t LEFT JOIN top_items ti ON true), "
    "firsts AS (SELECT user_id, items, target, rn FROM (SELECT *, row_number() OVER "
    "(PARTITION BY user_id ORDER BY rn) AS r FROM preds) WHERE r = 1), "
    "lookup AS (SELECT CAST(article_id AS VARCHAR) AS article_id, product_group_name, s3_url FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY t_dat DESC NULLS FIRST, "
    "customer_id DESC NULLS FIRST, article_id DESC NULLS FIRST, price DESC NULLS FIRST, "
    "sales_channel_id DESC NULLS FIRST, product_group_name DESC NULLS FIRST, s3_url DESC NULLS FIRST) AS r "
    "FROM extract WHERE article_id IS NOT NULL) WHERE r = 1), "
    "pairs AS (SELECT f.user_id, f.target AS target_item, f.items[1] AS predicted_item, "
    "t.s3_url AS target_image_url, p.s3_url AS predicted_image_url, t.product_group_name AS product_type, f.rn "
    "FROM firsts f LEFT JOIN lookup t ON t.article_id = f.target LEFT JOIN lookup p ON p.article_id = f.items[1]), "
    "head AS (SELECT CAST(row_number() OVER (ORDER BY rn, user_id) AS INTEGER) AS pos, * EXCLUDE (rn) FROM "
    "(SELECT * FROM pairs WHERE target_image_url IS NOT NULL AND target_image_url <> '' AND "
    "predicted_image_url IS NOT NULL AND predicted_image_url <> '' ORDER BY rn, user_id LIMIT 100))")
_SI = _LAB + (STAND_IN_CTE,)
FIRST_PREDICTION_SQL = _with(*_SI) + "SELECT user_id, items, target FROM firsts"
ITEM_LOOKUP_SQL = _with(*_SI) + "SELECT * FROM lookup"
LABELLED_PREDICTIONS_SQL = (
    _with(*_SI) + "SELECT f.user_id, CAST(u.pos AS INTEGER) AS pos, u.item AS product_id, "
    "CASE WHEN l.article_id IS NULL THEN 'NO_GROUP' ELSE l.product_group_name END AS product_type "
    "FROM firsts f, LATERAL (SELECT unnest(f.items) AS item, generate_subscripts(f.items, 1) AS pos) u "
    "LEFT JOIN lookup l ON l.article_id = u.item")
SAMPLED_SHOPPERS_SQL = (
    _with(*_SI) + "SELECT CAST(t.rn AS INTEGER) AS row_pos, t.customer_id AS user_id, f.items, f.target "
    "FROM test_rows t JOIN firsts f ON f.user_id IS NOT DISTINCT FROM t.customer_id WHERE t.rn <= 10")
PREDICTION_LOG_SQL = (
    _with(*_SI) + "SELECT CAST(t.rn AS INTEGER) AS row_pos, CAST(u.pos AS INTEGER) AS pos, "
    "t.customer_id AS user_id, u.item AS product_id, "
    "CASE WHEN l.article_id IS NULL THEN 'NO_GROUP' ELSE l.product_group_name END AS product_type, "
    "1.0::DOUBLE AS score FROM test_rows t JOIN firsts f ON f.user_id IS NOT DISTINCT FROM t.customer_id, "
    "LATERAL (SELECT unnest(f.items) AS item, generate_subscripts(f.items, 1) AS pos) u "
    "LEFT JOIN lookup l ON l.article_id = u.item WHERE t.rn <= 10")
PREDICTION_COVERAGE_SQL = (
    _with(*_SI) + "SELECT count(*)::BIGINT AS test_rows, count(*)::BIGINT AS predicted_rows, "
    "count(DISTINCT customer_id)::BIGINT + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)::BIGINT "
    "AS shoppers, true AS complete FROM test_rows")
INSPECTION_PAIRS_SQL = _with(*_SI) + "SELECT * EXCLUDE (rn) FROM pairs"
RANKED_ITEMS_SQL = (
    _with(*_SI) + "SELECT f.user_id, CAST(u.pos AS INTEGER) AS pos, u.item FROM firsts f, "
    "LATERAL (SELECT unnest(f.items) AS item, generate_subscripts(f.items, 1) AS pos) u")
PAIRS_WITH_IMAGES_SQL = (
    _with(*_SI) + "SELECT * EXCLUDE (rn) FROM pairs WHERE target_image_url IS NOT NULL AND "
    "target_image_url <> '' AND predicted_image_url IS NOT NULL AND predicted_image_url <> ''")
INSPECTION_HEAD_SQL = _with(*_SI) + "SELECT * FROM head"
PRODUCT_TYPES_SQL = _with(*_SI) + "SELECT DISTINCT product_type FROM head"
_NORM = f"lower(regexp_replace(query_text, '^{_WS}+|{_WS}+$', '', 'g'))"
FILTERED_REQUESTS_CTE = (
    f"req AS (SELECT request_id, product_type, {_NORM} AS query_norm FROM search_requests), "
    "kept AS (SELECT r.request_id, r.query_norm, h.* FROM req r JOIN head h "
    "ON r.product_type IS NULL OR r.product_type = h.product_type)")
PRODUCT_TYPE_FILTER_SQL = (_with(*_SI, FILTERED_REQUESTS_CTE)
                           + "SELECT request_id, pos, user_id FROM kept")
_CPS = ("(SELECT coalesce(sum(unicode(ch)), 0) FROM (SELECT unnest(string_split(query_norm, '')) AS ch) "
        "WHERE ch <> '')")
SIMILARITY_CTE = (
    "emb AS (SELECT row_number() OVER (ORDER BY vec_id) - 1 AS slot, embedding FROM embeddings), "
    "nemb AS (SELECT count(*) AS n FROM embeddings), "
    f"tv AS (SELECT r.request_id, e.embedding AS tvec FROM req r, nemb LEFT JOIN emb e ON e.slot = ({_CPS.replace('query_norm', 'r.query_norm')}) % nemb.n), "
    "iv AS (SELECT DISTINCT h.target_item, e.embedding AS ivec FROM head h, nemb "
    "LEFT JOIN emb e ON e.slot = TRY_CAST(h.target_item AS BIGINT) % nemb.n), "
    "scored AS (SELECT k.request_id, k.pos, k.user_id, k.target_item, k.predicted_item, k.product_type, "
    "k.target_image_url, k.predicted_image_url, CASE WHEN coalesce(k.query_norm = '', true) THEN NULL "
    "WHEN len(tv.tvec) = len(iv.ivec) THEN list_reduce(list_prepend(0.0::DOUBLE, "
    "list_transform(list_zip(tv.tvec, iv.ivec), lambda z: z[1]::DOUBLE * z[2]::DOUBLE)), lambda acc, v: acc + v) END AS score "
    "FROM kept k LEFT JOIN tv ON tv.request_id = k.request_id LEFT JOIN iv ON iv.target_item = k.target_item), "
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, pos) "
    "AS INTEGER) AS rank FROM scored)")
SIMILARITY_SEARCH_SQL = (_with(*_SI, FILTERED_REQUESTS_CTE, SIMILARITY_CTE)
                         + "SELECT request_id, rank, pos, user_id, score FROM ranked")
INSPECTOR_SEARCH_SQL = (
    _with(*_SI, FILTERED_REQUESTS_CTE, SIMILARITY_CTE)
    + "SELECT request_id, rank, score, target_item, predicted_item, product_type, "
      "'<img src=\"' || target_image_url || '\" height=\"100\">' AS target_image, "
      "'<img src=\"' || predicted_image_url || '\" height=\"100\">' AS predicted_image FROM ranked")

PURCHASE_OUTCOMES_SQL = (
    _with(*_CHAIN).rstrip() + ", arrivals AS (SELECT DISTINCT msg_offset, CAST(ingest_ts AS DATE) AS arrival_date FROM purchase_messages), "
    "marked AS (SELECT a.arrival_date, CASE WHEN t.msg_offset IS NULL THEN 'rejected' "
    "WHEN t.article_id IS NULL OR t.article_id NOT IN (SELECT article_id FROM typed_articles WHERE article_id IS NOT NULL) "
    "THEN 'unknown_article' "
    "WHEN t.customer_id IS NULL OR t.customer_id NOT IN (SELECT customer_id FROM typed_customers WHERE customer_id IS NOT NULL) "
    "THEN 'unknown_customer' "
    "WHEN t.customer_id NOT IN (SELECT customer_id FROM frequent) THEN 'infrequent_customer' ELSE 'kept' END AS outcome "
    "FROM arrivals a LEFT JOIN typed_transactions t USING (msg_offset)) "
    "SELECT arrival_date, outcome, count(*)::BIGINT AS messages FROM marked GROUP BY ALL")
POPULARITY_BASELINE_SQL = (
    _with(*_LAB).rstrip() + ", top AS (SELECT article_id, row_number() OVER (ORDER BY count(*) DESC, article_id) AS rank "
    "FROM labelled WHERE split = 'train' GROUP BY article_id QUALIFY rank <= 10), "
    "ranked AS (SELECT l.product_group_name, top.rank, CASE WHEN l.customer_id IN (SELECT customer_id FROM labelled "
    "WHERE split = 'train') THEN 'known' ELSE 'new' END AS shopper "
    "FROM labelled l LEFT JOIN top USING (article_id) WHERE split = 'test'), "
    "sliced AS (SELECT 'all' AS slice, 'all' AS value, rank FROM ranked "
    "UNION ALL SELECT 'product_group', product_group_name, rank FROM ranked "
    "UNION ALL SELECT 'shopper', shopper, rank FROM ranked) "
    "SELECT slice, value, count(*)::BIGINT AS test_rows, avg(CASE WHEN rank IS NULL THEN 0.0 ELSE 1.0 END)::DOUBLE AS recall, "
    "avg(CASE WHEN rank IS NULL THEN 0.0 ELSE 1.0 / log2(rank + 1) END)::DOUBLE AS ndcg FROM sliced GROUP BY ALL")
ALSO_BOUGHT_SQL = (
    _with(*_CHAIN[:-1]).rstrip() + ", pairs AS (SELECT DISTINCT customer_id, article_id FROM interactions), "
    "shared AS (SELECT a.article_id, b.article_id AS also_article_id, count(*)::BIGINT AS shared_customers "
    "FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.article_id <> b.article_id GROUP BY ALL) "
    "SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY shared_customers DESC, also_article_id) "
    "AS INTEGER) AS rank, also_article_id, shared_customers FROM shared QUALIFY rank <= 10")
