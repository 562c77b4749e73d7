"""Data quality: declarative tests, quarantine, column length checks and freshness SLAs."""
