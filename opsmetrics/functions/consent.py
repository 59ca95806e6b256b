"""Decoding of the consent token carried by each web event.

A token is JSON text such as
``{"vendors":{"enabled":[..],"disabled":[..]},"purposes":{"enabled":[..],"disabled":[..]}}``
with varying key order and spacing. It may be missing parts, truncated,
empty, ``null``, ``{}`` or not JSON.

The token is parsed once, strictly, inside a pair of brackets: text that holds
anything before or after the object is then not a list of one element, and
counts as invalid. ``enabled`` must be a list; text that looks like one doesn't
count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ConsentToken:
    """Columns derived from one parse of a token."""

    parsed: Column

    @property
    def is_object(self) -> Column:
        """True when the token is a JSON object (``{}`` included)."""
        only = F.size(F.try_variant_get(self.parsed, "$", "array<variant>")) == 1
        # Only an object can be read as a map; its values aren't looked into.
        return F.coalesce(only, F.lit(False)) & F.try_variant_get(self.parsed, "$[0]", "map<string,variant>").isNotNull()

    def _enabled(self, part: str) -> Column:
        """The elements of ``<part>.enabled``; NULL when it is not a list."""
        return F.when(self.is_object, F.try_variant_get(self.parsed, f"$[0].{part}.enabled", "array<variant>"))

    def _enabled_strings(self, part: str) -> Column:
        strings = F.filter(self._enabled(part), lambda x: F.schema_of_variant(x) == "STRING")
        return F.transform(strings, lambda x: F.try_variant_get(x, "$", "string"))

    @property
    def purposes_listed(self) -> Column:
        """Whether the token has a list of enabled purposes, empty or not."""
        return self._enabled("purposes").isNotNull()

    @property
    def purposes_enabled(self) -> Column:
        """Number of elements of ``purposes.enabled`` when it is a list, else 0."""
        return F.coalesce(F.array_size(self._enabled("purposes")), F.lit(0))

    @property
    def vendors_enabled(self) -> Column:
        """Number of elements of ``vendors.enabled`` when it is a list, else 0."""
        return F.coalesce(F.array_size(self._enabled("vendors")), F.lit(0))

    @property
    def has_consent(self) -> Column:
        """At least one purpose enabled; vendors do not count."""
        return self.purposes_enabled > 0

    @property
    def purposes_list(self) -> Column:
        """The strings in ``purposes.enabled``, NULL when not a list."""
        return self._enabled_strings("purposes")

    @property
    def vendors_list(self) -> Column:
        """The strings in ``vendors.enabled``, NULL when not a list."""
        return self._enabled_strings("vendors")


def parse_consent_token(token: Column) -> ConsentToken:
    """Parse a token column once and expose the derived columns."""
    return ConsentToken(F.try_parse_json(F.concat(F.lit("["), token, F.lit("]"))))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one complete JSON object and nothing else."""
    return parse_consent_token(text).is_object
