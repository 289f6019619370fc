"""Parse and split SDMX data request URLs: ``.../<dataflow>/<key>?startPeriod=..&endPeriod=..``."""

from __future__ import annotations

import re

# Query parameter that requests CSV with both codes and labels.
LABELLED_CSV_PARAM = "format=csvfilewithlabels"

_PERIOD_PARAMS = ("startPeriod", "endPeriod")


class FeedUrl:
    """Parses a request's dimension key and year range, and splits it into smaller requests."""

    def __init__(self, url: str):
        self.url = url
        self._path, _, query = url.partition("?")
        self._key = self._path.rpartition("/")[2]
        self._parameters = [parameter for parameter in query.split("&") if parameter]

    @property
    def slots(self) -> list[list[str]]:
        """The codes requested in each slot of the dimension key. An empty slot is a wildcard."""
        return [slot.split("+") if slot else [] for slot in self._key.split(".")]

    @property
    def years(self) -> tuple[int | None, int | None]:
        """The requested start and end years; ``None`` where no four-digit year is given."""
        start, end = map(self._year, _PERIOD_PARAMS)
        return start, end

    def _year(self, parameter_name: str) -> int | None:
        pairs = (parameter.partition("=") for parameter in self._parameters)
        text = next((value for name, _, value in pairs if name == parameter_name), "")
        return int(text) if re.fullmatch("[0-9]{4}", text) else None

    def around_slot(self, slot: int) -> tuple[str, str]:
        """Return the URL prefix and suffix around a key slot, for substituting other codes."""
        slots = self._key.split(".")
        slots += [""] * (slot + 1 - len(slots))
        prefix = self._path.removesuffix(self._key) + ".".join([*slots[:slot], ""])
        return prefix, ".".join(["", *slots[slot + 1 :]]) + self.url[len(self._path) :]

    def split(
        self, slot: int | None, max_codes: int | None, max_years: int | None
    ) -> list[FeedUrl]:
        """Split the request into smaller requests that together cover the same data.

        Each has at most ``max_codes`` codes in ``slot`` and at most ``max_years`` years. An empty
        slot or an open-ended range cannot be split and is left unchanged.
        """
        urls = (
            self._split_codes(slot, max_codes)
            if max_codes and slot is not None
            else [self]
        )
        if max_years:
            urls = [
                split_url for url in urls for split_url in url._split_years(max_years)
            ]
        return urls

    def _split_codes(self, slot: int, max_codes: int) -> list[FeedUrl]:
        codes = self.slots[slot] if slot < len(self.slots) else []
        prefix, suffix = self.around_slot(slot)
        batches = [
            codes[start : start + max_codes]
            for start in range(0, len(codes), max_codes)
        ]
        return [FeedUrl(prefix + "+".join(batch) + suffix) for batch in batches] or [
            self
        ]

    def _split_years(self, max_years: int) -> list[FeedUrl]:
        start, end = self.years
        if start is None or end is None or start > end:
            return [self]
        other_parameters = [
            item
            for item in self._parameters
            if item.partition("=")[0] not in _PERIOD_PARAMS
        ]
        year_ranges = [
            f"startPeriod={first_year:04d}&endPeriod={min(first_year + max_years - 1, end):04d}"
            for first_year in range(start, end + 1, max_years)
        ]
        return [
            FeedUrl(self._path + "?" + "&".join([year_range, *other_parameters]))
            for year_range in year_ranges
        ]
