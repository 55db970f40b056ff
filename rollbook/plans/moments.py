"""Default timestamps for jobs called from Python."""

from datetime import datetime

RESTORE_POINT = "08/02/25 17:08:39.726561000"
LATER_RESTORE_POINT = "09/03/25 11:53:43.473423000"

MASS_UPDATE_AT = datetime(2024, 12, 2, 3, 15)
MASS_DELETE_AT = datetime(2025, 2, 8, 17, 21, 4, 118230)

TABLES_STORED_AT = datetime(2025, 5, 1)
ROSTER_RECEIVED_AT = datetime(2025, 6, 1)
FORECAST_CUTOFF = datetime(2025, 2, 15)

MONTH_STARTS = (
    *(datetime(2024, month, 1) for month in range(10, 13)),
    *(datetime(2025, month, 1) for month in range(1, 6)),
)
