"""Default parameters for the season jobs, and validation of required settings."""

from __future__ import annotations

from datetime import datetime, timezone

DEFAULT_SEASON = 2025
SILVER_DATABASE = "racing_silver"
GOLD_DATABASE = "racing_gold"

# A fixed default as-of timestamp keeps reports on finished races reproducible.
DEFAULT_AS_OF = datetime(2025, 10, 1, tzinfo=timezone.utc)


class MissingSettingError(ValueError):
    """Raised when a job is started without a required setting."""


def require_settings(**settings: object) -> None:
    """Raise `MissingSettingError` listing any settings that are None or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingSettingError(f"missing required setting: {', '.join(missing)}")
