"""Declared schemas, natural keys and code lists. No job infers a schema from data."""

_LINEAGE_SCHEMA = "id bigint, ingested_at timestamp_ntz, source_file string"

# Schemas of the source tables.
SOURCE_SCHEMAS = {
    "hospitals": """
        hospital_code string, hospital_name string, network string, layout string,
        city string, region string, phu_id string""",
    "wait_pages": """
        page_id bigint, network string, url string, fetched_at timestamp_ntz,
        http_status int, html string""",
    "wastewater_feed": "line_id bigint, file_name string, fetched_at timestamp_ntz, line string",
    "catalogue_packages": """
        name string, title string, notes string,
        resources array<struct<id:string, format:string, name:string>>""",
    "catalogue_pages": """
        page_id bigint, dataset string, resource_id string, page_offset bigint,
        fetched_at timestamp_ntz, body string""",
    "unit_metrics": """
        record_id bigint, report_date string, phu_id string, phu_name string,
        total_tests string, positive_tests string, staffed_beds int, occupied_beds int,
        search_interest int""",
}

# Schemas of the ingested tables. Loads are append-only, so natural keys repeat with new ids.
STORED_SCHEMAS = {
    "ed_wait_times": f"""
        {_LINEAGE_SCHEMA}, scraped_at timestamp_ntz, source_updated string, hospital_code string,
        hospital_name string, region string, wait_hours int, wait_minutes int,
        wait_total_minutes int, raw_json string, network string, city string""",
    "wastewater_surveillance": f"""
        {_LINEAGE_SCHEMA}, location string, site string, city string, province string, country string,
        epi_year int, epi_week int, week_start date, virus_code string, virus_name string,
        viral_load_avg double, viral_load_min double, viral_load_max double,
        population_coverage double, raw_json string""",
    "school_cases": f"""
        {_LINEAGE_SCHEMA}, reported_date date, collected_date date, school_board string,
        school_name string, school_id string, municipality string, school_type string,
        confirmed_cases bigint, cumulative_cases bigint, raw_json string""",
    "outbreaks": f"""
        {_LINEAGE_SCHEMA}, outbreak_id string, date_outbreak_began date,
        date_outbreak_declared_over date, outbreak_status string, institution_name string,
        institution_address string, institution_city string, institution_type string,
        outbreak_type string, resident_cases bigint, staff_cases bigint, total_cases bigint,
        phu_id string, phu_name string, raw_json string""",
    "cases_by_age": f"""
        {_LINEAGE_SCHEMA}, reported_date date, age_group string, gender string, case_count bigint,
        cumulative_cases bigint, phu_id string, phu_name string, raw_json string""",
    "ingestion_log": """
        id bigint, run_id string, started_at timestamp_ntz, completed_at timestamp_ntz,
        dataset_name string, records_fetched bigint, records_inserted bigint, status string,
        error_message string, api_url string""",
}

# Nullable columns populated by newer loads. They read as null from files written without them.
_EXTRA_RAW_COLUMNS = {
    "ed_wait_times": "region_name string, page_id bigint, patients_total int, patients_waiting int",
    "wastewater_surveillance": "line_id bigint, file_name string, merge_action string",
    "school_cases": "page_id bigint, position int",
    "outbreaks": "page_id bigint, position int",
}

# Schemas of the warehouse's raw layer.
RAW_SCHEMAS = STORED_SCHEMAS | {
    name: f"{STORED_SCHEMAS[name]}, {extra}"
    for name, extra in _EXTRA_RAW_COLUMNS.items()
}

WEEK_KEY = ("epi_year", "epi_week")
MEASUREMENT_KEY = (*WEEK_KEY, "virus_code", "location")

NATURAL_KEYS = {
    "wastewater_surveillance": MEASUREMENT_KEY,
    "school_cases": ("school_name", "reported_date"),
    "outbreaks": ("outbreak_id",),
}

# Deduplication order: for each natural key, the row that sorts last is the current version.
LOAD_ORDER = ("ingested_at", "id")

# The feed's measure codes and their display names.
VIRUS_NAMES = {
    "covN2": "COVID-19",
    "fluA": "Influenza A",
    "fluB": "Influenza B",
    "rsv": "RSV",
}

# Values outside these limits are data entry errors or placeholders. Wait times are in minutes.
PLAUSIBLE_YEARS = (2020, 2030)
PLAUSIBLE_WEEKS = (1, 53)
MAX_PLAUSIBLE_WAIT_MINUTES = 720
