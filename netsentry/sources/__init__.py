"""Message sources: Kafka topics, replay files, and decoding into records."""

from netsentry.sources.feeds import (
    distinct_messages, distinct_stored_messages, kafka_options, kafka_stream, message_stream_from_files, messages,
    read_alert_topic, read_feed, read_table, read_xdr_topics,
)
from netsentry.sources.records import (
    decode_json, infer_record_schema, is_blank, is_record, parse_records, record_text, split_lines,
)

__all__ = [
    "distinct_messages", "distinct_stored_messages", "kafka_options", "kafka_stream", "message_stream_from_files",
    "messages", "read_alert_topic", "read_feed", "read_table", "read_xdr_topics",
    "decode_json", "infer_record_schema", "is_blank", "is_record", "parse_records", "record_text", "split_lines",
]
