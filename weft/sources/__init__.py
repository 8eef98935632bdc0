"""Readers: raw text lines, delimited text, CSV, articles, regex-parsed text,
XML rows, tables chosen at run time, message streams and file inventories."""

from weft.sources.files import (
    read_articles,
    read_csv,
    read_lines,
    read_named_table,
    read_regex,
    read_table,
    read_tsv,
    read_xml_rows,
    split_articles,
)
from weft.sources.inventory import dataset_size, file_inventory
from weft.sources.messages import (
    MESSAGE_SCHEMA,
    read_kafka,
    read_message_files,
)

__all__ = [
    "MESSAGE_SCHEMA", "dataset_size", "file_inventory", "read_articles",
    "read_csv", "read_kafka", "read_lines", "read_message_files",
    "read_named_table", "read_regex", "read_table", "read_tsv",
    "read_xml_rows", "split_articles",
]
