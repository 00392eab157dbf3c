"""Parameters of the screen, the refresh and the audit.

The defaults are the screen's published settings; every job takes a config so a caller can change
them without editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Venue codes of the other-listed directory that are kept, and the exchange each maps to.
OTHER_EXCHANGE_CODES = {"N": "NYSE", "A": "AMEX", "P": "AMEX"}

# Exchange and asset class values the security dimension allows.
EXCHANGES = ("NASDAQ", "NYSE", "AMEX")
ASSET_CLASSES = ("Fund", "Stock")

# Footer text of a symbol directory file; lines containing it are not securities.
DIRECTORY_FOOTER = "File Creation Time"

# Sector sentinels: the provider has no value, or the lookup failed.
SECTOR_NONE = "N/A"
SECTOR_ERROR = "Error"


@dataclass(frozen=True)
class ScanConfig:
    """Settings of the momentum screen."""

    min_avg_dollar_volume: float = 5_000_000.0
    min_adr_percent: float = 7.0
    min_close: float = 2.0
    dollar_volume_window: int = 1
    adr_window: int = 20
    gain_window_1m: int = 21
    gain_window_3m: int = 63
    gain_window_6m: int = 126
    ma_window: int = 200
    gain_percentile_1m: float = 0.50
    gain_percentile_3m: float = 0.60
    gain_percentile_6m: float = 0.60
    use_ma_filter: bool = True
    excluded_sectors: tuple[str, ...] = ()
    excluded_industries: tuple[str, ...] = ("Biotechnology",)

    def horizons(self) -> list[tuple[str, int, float]]:
        """(name, window in bars, percentile) for the 1m, 3m and 6m gain horizons."""
        return [
            ("1m", self.gain_window_1m, self.gain_percentile_1m),
            ("3m", self.gain_window_3m, self.gain_percentile_3m),
            ("6m", self.gain_window_6m, self.gain_percentile_6m),
        ]


@dataclass(frozen=True)
class AuditConfig:
    """A ticker is flagged when its first bar is older than ``min_age_days`` before ``as_of``
    and it holds fewer than ``min_rows`` bars."""

    as_of: dt.date = dt.date(2027, 1, 9)
    min_rows: int = 220
    min_age_days: int = 60


@dataclass(frozen=True)
class RefreshConfig:
    """A ticker without stored bars is loaded from ``as_of - backfill_days``."""

    as_of: dt.date = dt.date(2027, 1, 9)
    backfill_days: int = 730


DEFAULT_AS_OF = dt.date(2027, 1, 9)
