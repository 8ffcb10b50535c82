"""Schemas for the input tables and the listings produced by the jobs."""

from __future__ import annotations

from collections.abc import Mapping

CRAWL_KEY = ["source", "crawl_id"]
HOME_KEY = ["source", "id"]

# The `countryid` of every listing.
NETHERLANDS = 1

# Listing fields common to all sources.
LISTING_FIELDS = {
    "id": "string",
    "title": "string",
    "status": "string",
    "url": "string",
    "propertytype": "string",
    "description": "string",
    "rooms": "int",
    "bedrooms": "int",
    "bathrooms": "int",
    "street": "string",
    "streetnr": "string",
    "price": "int",
    "zipcode": "string",
    "city": "string",
    "province": "string",
    "lat": "double",
    "lon": "double",
    "photos": "array<string>",
    "construction_type": "string",
    "construction_year": "int",
    "deposit": "int",
    "livingsurface": "int",
    "totalvolume": "int",
    "floor": "int",
    "totalfloors": "int",
    "parking": "int",
    "furnishedstate": "string",
    "energylabel": "string",
    "servicecosts": "decimal(10,2)",
    "availablefromdate": "string",
    "available_date": "date",
    "countryid": "int",
}

# Export schema for listings: `photos` is a single semicolon-delimited string.
LISTING_COLUMNS = {
    "source": "string",
    "crawl_id": "bigint",
    **LISTING_FIELDS,
    "photos": "string",
}

ARCHIVED_FIELDS = {
    name: sql_type
    for name, sql_type in LISTING_FIELDS.items()
    if name not in ("province", "floor", "available_date")
}

# Property sheet columns, in export order (alphabetical).
SHEET_FIELDS = (
    "acceptance",
    "backyard_area",
    "bathroom_amenities",
    "contents",
    "energy_label",
    "garden",
    "garden_location",
    "heating",
    "hot_water",
    "house_number",
    "images",
    "insulation",
    "living_area",
    "location",
    "number_of_bathrooms",
    "number_of_floors",
    "number_of_rooms",
    "offered_since",
    "parking",
    "place",
    "price",
    "rental_agreement",
    "specifically",
    "status",
    "storage_space",
    "street",
    "type_of_construction",
    "type_of_house",
    "zipcode",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


TABLE_SCHEMAS = {
    "sources": """source string, layout string, host string, start_url string, allowed_domain string,
        extra_statuses array<int>""",
    "crawls": """crawl_id bigint, source string, kept string, started_at timestamp_ntz,
        finished_at timestamp_ntz""",
    "requests": """request_id bigint, source string, crawl_id bigint, method string, url string,
        request_body string, requested_at timestamp_ntz""",
    "responses": """response_id bigint, source string, crawl_id bigint, url string, final_url string,
        kind string, http_status int, body string, fetched_at timestamp_ntz""",
    "site_rules": """rule_id bigint, layout string, kind string, field string, priority int, locator string,
        label_is string, label_has string, nth int, take string, parser string, drop_prefix string,
        cut_at string, keyword string""",
    "feed_filters": "filter_id bigint, filter_set string, field string, op string, operands array<string>",
    "cards": """source string, crawl_id bigint, page_no int, pos int, detail_url string, status_raw string,
        seen_at timestamp_ntz""",
    "raw_listings": """record_id bigint, source string, crawl_id bigint, url string,
        scraped_at timestamp_ntz, status string, title string, address string, propertytype string,
        price string, deposit string, servicecosts string, livingsurface string, other_surface string,
        totalvolume string, rooms string, bedrooms string, bathrooms string, totalfloors string,
        construction_year string, energylabel string, parking string, availablefromdate string,
        lat string, lon string, description string, photos array<string>""",
    "listing_archive": "row_id bigint, source string, crawl_id bigint, scraped_at timestamp_ntz, "
    + to_ddl(ARCHIVED_FIELDS),
    "sheet_files": "file_id bigint, source string, exported_at timestamp_ntz, csv_text string",
    "pages": "page_id bigint, url string, html string",
}
