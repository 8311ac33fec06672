"""Extract folders: snapshot catalogue, delimited reads and writes."""

from payledger.sources.snapshots import catalog, choose_latest, latest, list_folder
from payledger.sources.extract import (
    load_latest_extract,
    read_delimited_strings,
    read_extract,
    write_delimited,
    write_extract,
)

__all__ = [
    "catalog",
    "choose_latest",
    "latest",
    "list_folder",
    "load_latest_extract",
    "read_delimited_strings",
    "read_extract",
    "write_delimited",
    "write_extract",
]
