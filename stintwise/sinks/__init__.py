"""Writers for keyed table upserts and CSV exports."""
