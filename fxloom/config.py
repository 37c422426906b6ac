"""Business constants and pipeline run settings.

Rates are always quoted in currency units per US dollar, so a higher rate means a weaker currency.
"""

from dataclasses import dataclass
from datetime import date

BASE_CURRENCY = "USD"
ANCHOR_CURRENCY = "BRL"

BACKFILL = "backfill"
INCREMENTAL = "incremental"
BACKFILL_START = date(2015, 1, 1)
INCREMENTAL_DATES = 45

VERSION_THRESHOLD_PCT = 2.0
OPEN_END_DATE = date(9999, 12, 31)

RECENT_DAYS = 30
FRAME_ROWS = 30
ALERT_THRESHOLD_PCT = -3.0
ALERT_FLAG = "FX_ALERT"

CHUNK_TARGET = 600
CONCEPTUAL_HITS = 3
HYBRID_HITS = 2
MAX_RESULT_ROWS = 500

# Currencies tracked when no currency map is provided. Each entry holds the history feed's label, the
# currency code, and whether the quote is inverted (dollars per unit instead of units per dollar).
DEFAULT_CURRENCIES = (
    ("Brazil", "BRL", False),
    ("Euro", "EUR", True),
    ("United Kingdom", "GBP", True),
    ("Japan", "JPY", False),
    ("Mexico", "MXN", False),
    ("Canada", "CAD", False),
    ("Australia", "AUD", True),
    ("Switzerland", "CHF", False),
    ("China", "CNY", False),
    ("India", "INR", False),
    ("South Korea", "KRW", False),
)

# Common currency aliases, in addition to codes and country names.
CURRENCY_NICKNAMES = {
    "us dollar": "USD",
    "real": "BRL",
    "reais": "BRL",
    "brazilian real": "BRL",
    "euro": "EUR",
    "euros": "EUR",
    "pound": "GBP",
    "pounds": "GBP",
    "british pound": "GBP",
    "sterling": "GBP",
    "pound sterling": "GBP",
    "yen": "JPY",
    "japanese yen": "JPY",
    "peso": "MXN",
    "mexican peso": "MXN",
    "canadian dollar": "CAD",
    "australian dollar": "AUD",
    "franc": "CHF",
    "swiss franc": "CHF",
    "yuan": "CNY",
    "chinese yuan": "CNY",
    "renminbi": "CNY",
    "rupee": "INR",
    "indian rupee": "INR",
    "the won": "KRW",
    "korean won": "KRW",
}

# Regimes (named date ranges) used when none are provided, in priority order. Both bounds are inclusive.
DEFAULT_REGIMES = (
    ("pre_pandemic", date(2015, 1, 1), date(2020, 2, 29)),
    ("pandemic", date(2020, 3, 1), date(2021, 12, 31)),
    ("post_pandemic", date(2022, 1, 1), OPEN_END_DATE),
)
UNDEFINED_REGIME = "undefined"
REGIME_NICKNAMES = {"covid": "pandemic", "covid 19": "pandemic"}


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    The window settings use different units: ``incremental_dates`` counts dates on which the feed
    published, ``recent_days`` counts calendar days and ``frame_rows`` counts observations per currency.
    """

    mode: str = BACKFILL
    backfill_start: date = BACKFILL_START
    incremental_dates: int = INCREMENTAL_DATES
    version_threshold_pct: float = VERSION_THRESHOLD_PCT
    insert_new_keys: bool = False
    update_existing: bool = False
    anchor: str = ANCHOR_CURRENCY
    recent_days: int = RECENT_DAYS
    frame_rows: int = FRAME_ROWS
    alert_threshold_pct: float = ALERT_THRESHOLD_PCT
    single_csv_files: bool = False

    def __post_init__(self) -> None:
        if self.mode not in (BACKFILL, INCREMENTAL):
            raise ValueError(
                f"unknown load mode {self.mode!r}; use {BACKFILL!r} or {INCREMENTAL!r}"
            )
        if self.incremental_dates < 1:
            raise ValueError("the incremental window must hold at least one date")
        if self.frame_rows < 1:
            raise ValueError("the rolling frame must hold at least one observation")
        if self.recent_days < 0:
            raise ValueError("the recent window cannot be negative")
