"""Column lists and types of the feeds and of every derived table."""

from __future__ import annotations

# The eleven integer article attributes, in the article table's order,
# interleaved with the two string attributes (product_group_name, index_code).
ARTICLE_COLUMNS = [
    "article_id", "product_code", "product_type_no", "product_group_name",
    "graphical_appearance_no", "colour_group_code", "perceived_colour_value_id",
    "perceived_colour_master_id", "department_no", "index_code", "index_group_no",
    "section_no", "garment_group_no",
]
ARTICLE_STRING_COLUMNS = ["product_group_name", "index_code"]
ARTICLE_INT_COLUMNS = [c for c in ARTICLE_COLUMNS if c not in ARTICLE_STRING_COLUMNS]

# Customer table order; the three numeric fields come first.
CUSTOMER_COLUMNS = [
    "active", "fn", "age", "club_member_status", "customer_id",
    "fashion_news_frequency", "postal_code",
]
CUSTOMER_NUMERIC_COLUMNS = ["active", "fn", "age"]
CUSTOMER_STRING_COLUMNS = [c for c in CUSTOMER_COLUMNS if c not in CUSTOMER_NUMERIC_COLUMNS]

IMAGE_COLUMNS = ["article_id", "s3_url"]

TRANSACTION_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
PRICE_TYPE = "decimal(38,20)"

# Article metadata: the image URL first, then the article columns.
ARTICLE_METADATA_COLUMNS = ["s3_url"] + ARTICLE_COLUMNS

# Expanded purchases, as stored.
EXPANDED_COLUMNS = ["article_id", "customer_id", "price", "sales_channel_id", "t_dat"]

# The 24-column interaction table.
INTERACTION_COLUMNS = (ARTICLE_METADATA_COLUMNS + CUSTOMER_COLUMNS
                       + ["price", "sales_channel_id", "t_dat"])

# The training extract moves s3_url to the end.
EXTRACT_COLUMNS = (ARTICLE_COLUMNS + CUSTOMER_COLUMNS
                   + ["price", "sales_channel_id", "t_dat", "s3_url"])

SPLITS = ["train", "valid", "test"]

# Categorical features of the user tower, then of the item tower.
USER_FEATURES = [
    "customer_id", "fn", "active", "club_member_status", "fashion_news_frequency",
    "postal_code", "age", "purchase_month", "purchase_year",
]
ITEM_FEATURES = list(ARTICLE_COLUMNS)
CATEGORICAL_FEATURES = USER_FEATURES + ITEM_FEATURES

# Features that one customer row, one article row or one purchase day fixes together.
CONTEXT_FEATURES = ["purchase_month", "purchase_year"]
FEATURE_GROUPS = [[f for f in USER_FEATURES if f not in CONTEXT_FEATURES], ITEM_FEATURES, CONTEXT_FEATURES]

MODEL_COLUMNS = ["split"] + USER_FEATURES + ITEM_FEATURES + ["avg_price"]

# Role tags carried in column metadata.
USER_TAG, ITEM_TAG, USER_ID_TAG, ITEM_ID_TAG = "user", "item", "user_id", "item_id"

# Total order on purchases: day, shopper, article, price, channel (NULLs last).
PURCHASE_ORDER = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
