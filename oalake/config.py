"""Default parameters of the jobs.

Every job takes these as keyword arguments; production runs pass the current
time as ``as_of``.  The defaults describe one fixed run so that results can be
repeated exactly.
"""

# Run time of the work-side jobs (a Wednesday, UTC).
DEFAULT_AS_OF = "2024-01-31 00:00:00"

# Run time of the request-log jobs, and the first calendar day expected to have logs.
DEFAULT_LOG_AS_OF = "2019-10-01 00:00:00"
DEFAULT_LOG_START = "2019-01-01"

# The client whose requests are counted.
DEFAULT_CLIENT_EMAIL = "api-client@example.org"

# The repository that carries PubMed Central records, and its record-id prefix.
DEFAULT_PMC_ENDPOINT_NAME = "Central Biomedical Archive"
DEFAULT_PMC_PMH_PREFIX = "oai:pmc.archive.example:"

# Dump rows whose ``updated`` is not after this are sentinel or missing times.
UPDATED_FLOOR = "1043-01-01 00:00:00"

# Array elements read from each work record's location and author lists.
MAX_ITEMS = 10

# Publication floors that protect serving tables from undersized batches in production.
PRODUCTION_FLOORS = {
    "pmc_lookup": 5_000_000,
    "pmc_published_versions": 4_500_000,
    "articles_by_journal_repo": 1_000_000,
    "oa_rates_by_journal_year": 1_000_000,
    "journal_requests_by_month": 500_000,
    "oa_journal_years": 100_000,
    "doaj_journal_years": 50_000,
}
