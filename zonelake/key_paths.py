"""Convert between object keys and paths relative to a zone root.

The path is usually identical to the key, with two exceptions:

- A segment that is not a safe file name, typically because it is too long, is encoded as nested
  directories: ``~~+<chunk>/~~+<chunk>/~~-<last chunk>``.
- A ``delivered_at=<time>`` partition directory anywhere in the path records the delivery time and
  is not part of the key, so multiple versions of a file can coexist.
"""

import re
from datetime import datetime
from urllib.parse import unquote, unquote_plus

# Directory for job ledgers and checkpoints. It never contains delivered files.
METADATA_DIR = "_zonelake"
DELIVERY_PARTITION_PREFIX = "delivered_at="
MAX_NAME_BYTES = 255

_GOES_ON, _ENDS = "~~+", "~~-"
_CHUNK_SIZE = (MAX_NAME_BYTES - len(_ENDS)) // 4
_UNSAFE_NAME_PATTERN = re.compile(
    rf"[:\x00-\x1f]|\A(~~[+-]|{DELIVERY_PARTITION_PREFIX}|(\.?\.?|{METADATA_DIR})\Z)"
)


def path_of(key: str) -> str:
    """Convert an object key to a relative path that cannot escape the root directory."""
    return "/".join(map(_encode_path_segment, key.split("/")))


def path_to_key(path: str) -> str:
    """Convert a relative path to its object key."""
    key_segments, buffer = [], ""
    for segment in path.split("/"):
        if segment.startswith(_GOES_ON):
            buffer += segment.removeprefix(_GOES_ON)
        elif segment.startswith(_ENDS):
            key_segments.append(unquote(buffer + segment.removeprefix(_ENDS)))
            buffer = ""
        elif not segment.startswith(DELIVERY_PARTITION_PREFIX):
            key_segments.append(segment)
    return "/".join(key_segments)


def format_delivery_partition(delivered_at: datetime) -> str:
    """Return the partition directory name for a delivery time."""
    return DELIVERY_PARTITION_PREFIX + delivered_at.isoformat().replace(":", "~3A")


def parse_delivery_time(path: str) -> datetime | None:
    """Parse the delivery time from a path, returning None if it is missing or invalid."""
    matches = re.findall(rf"(?:\A|/){DELIVERY_PARTITION_PREFIX}([^/]*)", path)
    try:
        return datetime.fromisoformat(unquote_plus(matches[-1].replace("~", "%")))
    except (IndexError, ValueError):
        return None


def _encode_path_segment(name: str) -> str:
    if len(name.encode()) <= MAX_NAME_BYTES and not _UNSAFE_NAME_PATTERN.search(name):
        return name
    escaped = re.sub(r"[%:\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", name)
    *chunks, last_chunk = (
        escaped[i : i + _CHUNK_SIZE] for i in range(0, len(escaped) or 1, _CHUNK_SIZE)
    )
    return "/".join([*(_GOES_ON + chunk for chunk in chunks), _ENDS + last_chunk])
