"""Default names of the platform's topics."""

RAW_PRODUCTS = "shop-raw"
CLEAN_PRODUCTS = "shop-clear"
AVRO_PRODUCTS = "shop-avro"
WORD_UPDATES = "ban-words"
CHAT_WORD_UPDATES = "ban-word-updates"
SEARCHES = "client-searches"
CATEGORY_TABLE = "products_by_category"
SEARCH_FEED = "SEARCHES_WITH_PRODUCTS"
RECOMMENDATIONS = "client-recommendations"
MODERATED_CHAT = "filtered-messages"
REQUESTS = "requests"

CDC_PREFIX = "customers.public"
USER_CHANGES = f"{CDC_PREFIX}.users"
ORDER_CHANGES = f"{CDC_PREFIX}.orders"

# Prefix for change logs that start with a chunked snapshot.
SNAPSHOT_PREFIX = "customers.snapshot"

# Mirrored topics are prefixed with the alias of their source cluster.
SOURCE_ALIAS = "primary"
