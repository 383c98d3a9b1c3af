"""Run settings and their JSON serialization."""

import json
from dataclasses import dataclass
from enum import StrEnum
from typing import Self
from zoneinfo import ZoneInfo

from levymill.errors import InputError

# Maps parameter file keys to Settings fields.
PARAMETER_KEYS = {
    "Imports_Folder_Path": "imports_folder",
    "Filing_Frequency": "filing_frequency",
    "Allow_ZIP_Fallback": "allow_zip_fallback",
    "Timezone": "time_zone",
}


class FilingFrequency(StrEnum):
    """How often a tax return is filed."""

    MONTHLY = "Monthly"
    QUARTERLY = "Quarterly"
    ANNUAL = "Annual"


@dataclass(frozen=True)
class Settings:
    """Run settings chosen by finance. Invalid values raise ``InputError`` on construction."""

    imports_folder: str | None = None
    filing_frequency: FilingFrequency = FilingFrequency.QUARTERLY
    allow_zip_fallback: bool = True
    time_zone: str = "America/Denver"

    def __post_init__(self) -> None:
        errors = []
        if self.filing_frequency not in list(FilingFrequency):
            allowed = ", ".join(FilingFrequency)
            errors.append(
                f"filing frequency {self.filing_frequency!r} is not one of {allowed}"
            )
        if not isinstance(self.allow_zip_fallback, bool):
            errors.append(
                f"ZIP fallback must be true or false, not {self.allow_zip_fallback!r}"
            )
        try:
            ZoneInfo(self.time_zone)
        except (KeyError, ValueError, TypeError, OSError):
            errors.append(f"unknown time zone {self.time_zone!r}")
        if errors:
            raise InputError(*errors)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse settings from the JSON text of a parameter file. Missing keys use the defaults."""
        try:
            params = json.loads(text)
        except json.JSONDecodeError as error:
            raise InputError(
                f"the parameter file is not valid JSON: {error}"
            ) from error
        if not isinstance(params, dict):
            raise InputError("the parameter file must hold one JSON object")
        return cls(
            **{
                field: params[key]
                for key, field in PARAMETER_KEYS.items()
                if key in params
            }
        )

    def to_json(self) -> str:
        """Serialize the settings as JSON in the parameter file format."""
        return json.dumps(
            {key: getattr(self, field) for key, field in PARAMETER_KEYS.items()}
        )


DEFAULT_SETTINGS = Settings()
