"""Key columns for each entity, from a series down to a single car's lap."""

SERIES = ["series_id"]
SEASON = [*SERIES, "year"]
RACE = [*SEASON, "round"]
RACE_LAP = [*RACE, "lap_number"]
ENTRY = [*RACE, "driver"]
STINT = [*ENTRY, "stint"]
LAP = [*ENTRY, "lap_number"]
CAREER = [*SERIES, "driver"]
DRIVER_SEASON = [*SEASON, "driver"]
RACE_FEED = [*RACE, "dataset"]
