"""Business defaults and the configuration of the three zones."""

from dataclasses import dataclass

HOME_STATE = "SP"
# Substring that identifies an accident's cause as a mechanical failure.
MECHANICAL_CAUSE = "falhas mec"

# Holiday categories that count as non-working days.
NATIONAL = "NACIONAL"
STATE = "ESTADUAL"
MUNICIPAL = "MUNICIPAL"

# Terminal statuses of a service order.
STATUS_FINISHED = "FINALIZADO"
STATUS_CANCELLED = "CANCELADO"

# Object key prefix of each zone.
RAW_PREFIX = "analise/"
TRUSTED_PREFIX = "trusted/"
CLIENT_PREFIX = "client/"


@dataclass(frozen=True)
class Zones:
    """Zone locations and the filters applied to the client's data.

    Each zone has a root folder and an object key prefix relative to that root.
    """

    raw: str
    trusted: str
    client: str
    raw_prefix: str = RAW_PREFIX
    trusted_prefix: str = TRUSTED_PREFIX
    client_prefix: str = CLIENT_PREFIX
    state: str = HOME_STATE
    cause: str = MECHANICAL_CAUSE


def zone_folder(root: str, prefix: str) -> str:
    """Join a zone's root and key prefix into a folder path."""
    if prefix and not prefix.endswith("/"):
        raise ValueError(f"The prefix {prefix!r} must be a folder, ending with '/'.")
    return f"{root}/{prefix}".rstrip("/")
