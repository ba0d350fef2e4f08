"""What a rollout looks like: its components, reason catalogs, rules and segment.

Everything that is specific to one rollout lives here, so the reports themselves are
generic over any multi-step migration that reports a flag, two reason codes, a duration
and a version per component.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The migrated components, in the order every report lists them.
COMPONENTS: tuple[str, ...] = (
    "history",
    "bookmarks",
    "open_tabs",
    "fxa",
    "gecko",
    "logins",
    "settings",
    "addons",
    "telemetry_identifiers",
    "search",
    "pinned_sites",
)

# Failure reason catalog: the code sent by a client is the 1-based position in this list.
FAILURE_REASONS: tuple[str, ...] = (
    "LOGINS_MP_CHECK",
    "LOGINS_UNSUPPORTED_LOGINS_DB",
    "LOGINS_ENCRYPTION",
    "LOGINS_GET",
    "LOGINS_RUST_IMPORT",
    "SETTINGS_MISSING_FHR_VALUE",
    "SETTINGS_WRONG_TELEMETRY_VALUE",
    "ADDON_QUERY",
    "FXA_CORRUPT_ACCOUNT_STATE",
    "FXA_UNSUPPORTED_VERSIONS",
    "FXA_SIGN_IN_FAILED",
    "FXA_CUSTOM_SERVER",
    "HISTORY_MISSING_DB_PATH",
    "HISTORY_RUST_EXCEPTION",
    "HISTORY_TELEMETRY_EXCEPTION",
    "BOOKMARKS_MISSING_DB_PATH",
    "BOOKMARKS_RUST_EXCEPTION",
    "BOOKMARKS_TELEMETRY_EXCEPTION",
    "LOGINS_UNEXPECTED_EXCEPTION",
    "LOGINS_MISSING_PROFILE",
    "OPEN_TABS_MISSING_PROFILE",
    "OPEN_TABS_MIGRATE_EXCEPTION",
    "OPEN_TABS_NO_SNAPSHOT",
    "OPEN_TABS_RESTORE_EXCEPTION",
    "GECKO_MISSING_PROFILE",
    "GECKO_UNEXPECTED_EXCEPTION",
    "SETTINGS_MIGRATE_EXCEPTION",
    "ADDON_UNEXPECTED_EXCEPTION",
    "TELEMETRY_IDENTIFIERS_MISSING_PROFILE",
    "TELEMETRY_IDENTIFIERS_MIGRATE_EXCEPTION",
    "SEARCH_NO_DEFAULT",
    "SEARCH_NO_MATCH",
    "SEARCH_EXCEPTION",
    "PINNED_SITES_MISSING_DB_PATH",
    "PINNED_SITES_MISSING_READ_FAILURE",
)

# Success reason catalog, coded the same way.
SUCCESS_REASONS: tuple[str, ...] = (
    "LOGINS_MP_SET",
    "LOGINS_MIGRATED",
    "FXA_NO_ACCOUNT",
    "FXA_BAD_AUTH",
    "FXA_SIGNED_IN",
    "SETTINGS_NO_PREFS",
    "SETTINGS_MIGRATED",
    "ADDONS_NO",
    "ADDONS_MIGRATED",
    "HISTORY_NO_DB",
    "HISTORY_MIGRATED",
    "BOOKMARKS_NO_DB",
    "BOOKMARKS_MIGRATED",
    "OPEN_TABS_MIGRATED",
    "GECKO_MIGRATED",
    "TELEMETRY_IDENTIFIERS_MIGRATED",
    "FXA_WILL_RETRY",
    "SEARCH_MIGRATED",
    "PINNED_SITES_NONE",
    "PINNED_SITES_MIGRATED",
)


@dataclass(frozen=True)
class Segment:
    """The old-app population counted as "not yet migrated" by the activity reports.

    Values are compared exactly: case-sensitive and untrimmed, as the raw channel is.
    """

    app_name: str = "Classic"
    os: str = "Android"
    channel: str = "beta"


@dataclass(frozen=True)
class RolloutSpec:
    """Components, catalogs and the rollout-specific attempt rules."""

    components: tuple[str, ...] = COMPONENTS
    failure_reasons: tuple[str, ...] = FAILURE_REASONS
    success_reasons: tuple[str, ...] = SUCCESS_REASONS
    # Version-list key that reports versions of no single component.
    other_key: str = "__other__"
    # Version assumed by the attempts report when a component reports none.
    default_version: str = "1"
    # Components for which a success reason alone marks an attempt.
    success_reason_attempts: tuple[str, ...] = ("settings",)
    # Components for which a value under `other_key` marks an attempt.
    other_version_attempts: tuple[str, ...] = ("addons",)
    # Shortened names used in the error-count report's column names.
    count_column_names: dict[str, str] = field(
        default_factory=lambda: {"telemetry_identifiers": "telemetry_ids"}
    )
    segment: Segment = Segment()
    # First day of the rollout; analyses of the whole rollout start here.
    first_day: dt.date = dt.date(2026, 2, 1)

    def flag_field(self, component: str) -> str:
        return f"migration_{component}_any_failures"

    def failure_field(self, component: str) -> str:
        return f"migration_{component}_failure_reason"

    def success_field(self, component: str) -> str:
        return f"migration_{component}_success_reason"

    def duration_field(self, component: str) -> str:
        return f"migration_{component}_total_duration"

    versions_field: str = "migration_migration_versions"

    def error_count_column(self, component: str) -> str:
        return f"{self.count_column_names.get(component, component)}_failed_count"

    def check_components(self, selected: tuple[str, ...] | list[str] | None) -> tuple[str, ...]:
        """Validate a component selection; None means all components."""
        if selected is None:
            return self.components
        chosen = tuple(selected)
        unknown = [c for c in chosen if c not in self.components]
        if unknown:
            raise ValueError(f"unknown components: {unknown}")
        return chosen


DEFAULT_SPEC = RolloutSpec()
