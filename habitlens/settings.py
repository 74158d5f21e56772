"""Runtime settings, read from environment variables to keep secrets out of the Spark config."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from habitlens.functions.crypto import DataKey

AS_OF = "HABITLENS_AS_OF"
DATA_KEY = "HABITLENS_DATA_KEY"
NEXT_DATA_KEY = "HABITLENS_NEXT_DATA_KEY"
DATABASE_LOGIN = {"user": "HABITLENS_DB_USER", "password": "HABITLENS_DB_PASSWORD"}


def get_as_of_time() -> datetime:
    """Return the reporting time as a naive UTC datetime: ``HABITLENS_AS_OF`` if set, else now."""
    override = os.environ.get(AS_OF)
    as_of = datetime.fromisoformat(override) if override else datetime.now(UTC)
    return as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of


def get_optional_key(env_var: str = DATA_KEY) -> DataKey | None:
    """Load the base64-encoded key from ``env_var``, or return None if it is not set."""
    encoded = os.environ.get(env_var)
    return DataKey.from_base64(encoded) if encoded else None


def get_required_key(env_var: str = DATA_KEY) -> DataKey:
    """Load the base64-encoded key from ``env_var``, raising ``LookupError`` if it is not set."""
    key = get_optional_key(env_var)
    if key is None:
        raise LookupError(f"set {env_var} to a base64-encoded 32-byte key")
    return key


def get_database_credentials() -> dict[str, str]:
    """Return the JDBC ``user`` and ``password`` properties, omitting any that are not set."""
    return {
        name: os.environ[env_var]
        for name, env_var in DATABASE_LOGIN.items()
        if env_var in os.environ
    }
