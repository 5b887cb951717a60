"""Fixed parameters of the wave analytics, gathered in one frozen object.

Every job takes a ``Settings`` (default ``DEFAULTS``) so a deployment can change a
threshold without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Unit conversion: feet per metre.
    feet_per_metre: float = 3.28084
    # Record waves used as yardsticks: the surfable record (26.2 m) and the
    # largest recorded run-up (524 m).
    nazare_height_m: float = 26.2
    lituya_height_m: float = 524.0
    # A reading is surfable from this height (inclusive).
    surfable_height_m: float = 1.5
    # Readings at or above these limits are sensor codes, not measurements.
    max_height_m: float = 30.0
    max_period_s: float = 100.0
    max_wind_ms: float = 100.0
    # Final score weights: peak size, surfable frequency, seismic recurrence.
    peak_weight: float = 0.5
    frequency_weight: float = 0.3
    seismic_weight: float = 0.2
    # Earthquakes counted for a station.
    quake_radius_km: float = 500.0
    quake_min_magnitude: float = 4.0
    earth_radius_km: float = 6371.0088
    # Buoy archive years read by the clean job (inclusive).
    buoy_first_year: int = 2010
    buoy_last_year: int = 2023
    # Storm release years read by the ingest job (inclusive).
    storm_first_year: int = 2000
    storm_last_year: int = 2023
    # Retrieval: chunk size and overlap in characters, neighbours per question.
    chunk_size: int = 500
    chunk_overlap: int = 50
    top_k: int = 3
    # Forecast split.
    split_seed: int = 42
    test_fraction: float = 0.2
    # Files a stream source takes per micro-batch (the bound on each trigger's input).
    stream_files_per_trigger: int = 16
    # Largest dimension table the jobs will broadcast, in rows.
    broadcast_row_limit: int = 100_000
    # Seasons by month.
    seasons: tuple = field(
        default=(
            ("Winter", (12, 1, 2)),
            ("Spring", (3, 4, 5)),
            ("Summer", (6, 7, 8)),
            ("Fall", (9, 10, 11)),
        )
    )
    # Months of the Atlantic hurricane season.
    hurricane_months: tuple = (6, 7, 8, 9, 10, 11)


DEFAULTS = Settings()
