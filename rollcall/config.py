"""One school's installation, as a TOML file describes it. ``school.example.toml`` shows every key."""

import os
import tomllib
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from pathlib import Path
from string import Template
from typing import TypeVar
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from rollcall.plans.delivery.manifest import MessageTemplates
from rollcall.plans.delivery.weekly_run import ReportFolders
from rollcall.plans.warehouse.compaction import compacted_log_table
from rollcall.plans.warehouse.extract import open_snapshot
from rollcall.settings import Settings
from rollcall.sinks.mail import Mailer, OutboxTransport, SmtpTransport
from rollcall.sources.connectors import (
    FrameSource,
    JdbcSource,
    JdbcTable,
    ParquetSource,
    Source,
)
from rollcall.sources.directory import scan_directory
from rollcall.sources.text_export import as_activity, import_text_log
from rollcall.storage.folders import qualify_path

Built = TypeVar("Built")


class ConfigError(ValueError):
    """Raised when configuration required by a command is missing or invalid."""


class Config:
    """Builds the library's configuration objects. Each section is validated lazily, when a command needs it."""

    def __init__(self, path: str | Path) -> None:
        try:
            self._sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"Cannot read {path}: {error}") from None
        _reject_unknown_keys(
            self._sections,
            str(path),
            "source",
            "settings",
            "folders",
            "messages",
            "mail",
        )

    def settings(self, run_date: date | None = None) -> Settings:
        """Return the settings for ``run_date``, which defaults to today in the school's time zone."""
        section = self._section("settings")
        options = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in section.items()
        }
        settings = _build_from_section(partial(Settings, run_date), "settings", options)
        return settings.on(
            run_date or datetime.now(ZoneInfo(settings.time_zone)).date()
        )

    def source(self, spark: SparkSession) -> Source:
        section = self._section("source")
        _reject_unknown_keys(
            section,
            "[source]",
            "folder",
            "snapshot",
            "jdbc",
            "directory",
            "compacted_log",
            "text_log",
        )
        source_type = _require_one_of(section, "source", "folder", "snapshot", "jdbc")
        if source_type == "folder":
            base_source = ParquetSource(section["folder"])
        elif source_type == "snapshot":
            base_source = open_snapshot(spark, section["snapshot"])
        else:
            base_source = _build_jdbc_source(section["jdbc"])

        overrides = {}
        if "directory" in section:
            overrides["branch_directory"] = scan_directory(spark, section["directory"])
        if "compacted_log" in section:
            log_table = compacted_log_table(spark, section["compacted_log"])
            if not log_table.versions.live():
                raise ConfigError(
                    f"[source]: there is no compacted log in {section['compacted_log']}"
                )
            overrides["activity"] = log_table.read().drop("copies")
        elif "text_log" in section:
            records = _build_from_section(
                partial(import_text_log, spark), "source.text_log", section["text_log"]
            )
            overrides["activity"] = as_activity(records, self.settings().time_zone)
        return (
            FrameSource(overrides, fallback=base_source) if overrides else base_source
        )

    def folders(self) -> ReportFolders:
        return _build_from_section(ReportFolders, "folders", self._section("folders"))

    def templates(self) -> MessageTemplates:
        return _build_from_section(
            MessageTemplates, "messages", self._section("messages")
        )

    def mailer(self, spark: SparkSession) -> Mailer:
        section = self._section("mail")
        if _require_one_of(section, "mail", "smtp", "outbox") == "smtp":
            transport = _build_from_section(
                SmtpTransport, "mail.smtp", section.pop("smtp")
            )
        else:
            transport = OutboxTransport(qualify_path(spark, section.pop("outbox")))
        return _build_from_section(Mailer, "mail", section | {"transport": transport})

    def _section(self, name: str) -> dict:
        return dict(self._sections.get(name, {}))


def _build_jdbc_source(section: dict) -> JdbcSource:
    """Build a JDBC source, expanding ``${NAME}`` environment variables in options to keep passwords out of the file."""
    try:
        options = {
            key: Template(str(value)).substitute(os.environ)
            for key, value in section.get("options", {}).items()
        }
    except KeyError as missing:
        raise ConfigError(
            f"[source.jdbc] needs the environment variable {missing}"
        ) from None
    tables = {
        name: _build_from_section(
            JdbcTable, f"source.jdbc.tables.{name}", {"table": name} | table_options
        )
        for name, table_options in section.get("tables", {}).items()
    }
    return _build_from_section(
        JdbcSource, "source.jdbc", section | {"options": options, "tables": tables}
    )


def _reject_unknown_keys(section: dict, location: str, *allowed_keys: str) -> None:
    if unknown_keys := sorted(section.keys() - set(allowed_keys)):
        raise ConfigError(
            f"{location} has unknown keys {unknown_keys}; known are {', '.join(allowed_keys)}"
        )


def _require_one_of(section: dict, section_name: str, *keys: str) -> str:
    present_keys = [key for key in keys if key in section]
    if len(present_keys) != 1:
        raise ConfigError(f"[{section_name}] needs exactly one of {', '.join(keys)}")
    return present_keys[0]


def _build_from_section(
    factory: Callable[..., Built], section_name: str, options: dict
) -> Built:
    try:
        return factory(**options)
    except (TypeError, ValueError) as error:
        raise ConfigError(f"[{section_name}]: {error}") from None
