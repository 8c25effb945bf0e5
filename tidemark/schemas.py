"""Schemas shared by topics, ledgers and reports, as Spark DDL strings."""

#: The Kafka source's record schema; file-backed topics store exactly this.
WIRE = ("key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")

#: A decoded record.
RECORD = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"

#: One batch's offsets in one partition, half-open ``[from_offset, end_offset)``.
OFFSET_RANGE = "batch_id bigint, topic string, partition int, from_offset bigint, end_offset bigint"

#: A ledger row: a consumer group's processed range.
LEDGER = "group_id string, topic string, partition int, from_offset bigint, end_offset bigint"

#: Where a group starts reading a partition.
POSITION = "topic string, partition int, start_offset bigint"

#: Records per whole value within one batch.
VALUE_COUNT = "batch_id bigint, value string, n bigint"

#: Identity of a record in a topic.
RECORD_ID = ["topic", "partition", "offset"]
