"""Domain constants: allowed values, default business thresholds and key columns."""

# Allowed values for order validation.
CRYPTOCURRENCIES = ("BITCOIN", "ETHEREUM", "DOGECOIN")
PAYMENT_METHODS = (
    "CASH",
    "CREDIT CARD",
    "DEBIT CARD",
    "PAYPAL",
    "VENMO",
    "ZELLE",
    *CRYPTOCURRENCIES,
)
PAYMENT_STATUSES = ("PAID", "PENDING", "FAILED")
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")

# Default business thresholds. All are exclusive: a value must be strictly greater to qualify.
HOURLY_LIMIT = 6
HIGH_VALUE_LIMIT = 4000
REGULAR_LIMIT = 900
VIP_LIMIT = 3500

# Number of entries in each dashboard ranking.
TOP_N = 10

# Placeholder city, postal code and country for addresses the geocoder has not resolved.
UNKNOWN_LOCATION = "Unknown"

# ETL stage numbers, as recorded in the processed-batch log.
SILVER_STAGE = 1
GOLD_STAGE = 2

# Fields present in every stored order, in schema order.
ORDER_FIELDS = (
    "order_id",
    "order_date",
    "customer_id",
    "shipping_address",
    "total_amount",
    "order_items",
    "payment_method",
    "payment_status",
    "order_status",
    "message",
)

# A record's position in Kafka.
KAFKA_POSITION_COLUMNS = ("topic", "kafka_partition", "kafka_offset")

# Kafka record metadata: everything except the value.
ENVELOPE_COLUMNS = (*KAFKA_POSITION_COLUMNS, "kafka_ts", "timestamp_type", "record_key")

# Unique key of a bronze row; a retried batch writes the same partition and offset again under a new batch ID.
ROW_KEY_COLUMNS = ("batch_id", "kafka_partition", "kafka_offset")

# Sorts the records of one order from oldest to newest, without ties.
RECENCY_COLUMNS = ("kafka_ts", "kafka_partition", "kafka_offset", "batch_id")

LOCATION_COLUMNS = ("city", "postal_code", "country")
