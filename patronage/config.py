"""Column names of the customer snapshot and the order log.

Operators take column names as parameters; these are their defaults.
"""

KEY = "master_id"
CHANNEL = "order_channel"
LAST_CHANNEL = "last_order_channel"
FIRST_DATE = "first_order_date"
LAST_DATE = "last_order_date"
LAST_DATE_ONLINE = "last_order_date_online"
LAST_DATE_OFFLINE = "last_order_date_offline"
ORDERS_ONLINE = "order_num_total_ever_online"
ORDERS_OFFLINE = "order_num_total_ever_offline"
VALUE_OFFLINE = "customer_value_total_ever_offline"
VALUE_ONLINE = "customer_value_total_ever_online"
CATEGORIES = "interested_in_categories_12"

DATE_COLUMNS = (FIRST_DATE, LAST_DATE, LAST_DATE_ONLINE, LAST_DATE_OFFLINE)

# The four per-channel order and spend columns, in snapshot order.
CHANNEL_COLUMNS = (ORDERS_ONLINE, ORDERS_OFFLINE, VALUE_OFFLINE, VALUE_ONLINE)

TOTAL_ORDER = "total_order"
TOTAL_VALUE = "total_value"

# Order log.
ORDER_ID = "order_id"
ORDER_TS = "order_ts"
INGESTED_AT = "ingested_at"
ORDER_CHANNEL = "channel"
STORE_CODE = "store_code"
AMOUNT = "amount"
ITEMS = "items"
ORDER_CATEGORIES = "categories"

# Channel value of store (offline) orders; every other channel is online.
STORE_CHANNEL = "store"

# Days between the latest order in the data and the analysis date.
AS_OF_LAG_DAYS = 2
