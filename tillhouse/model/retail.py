"""The retail model: two three-level hierarchies, customers, sales and a location bridge table."""

from datetime import datetime

from tillhouse.model.specs import (
    KEYS_ONLY,
    MONEY,
    RESTAMP,
    TEXT,
    TIME,
    Entity,
    Field,
    Parent,
)

# Timestamp of the initial full extract, and the default load time for jobs.
FULL_EXTRACT_TIME = datetime(2024, 1, 1)
# Likewise for the full extract taken after the incremental deliveries.
LATER_EXTRACT_TIME = datetime(2024, 2, 13)

COUNTRY = Entity(
    "country",
    key="country_key",
    fields=(Field("id"), Field("country_desc", TEXT, width=256)),
)

REGION = Entity(
    "region",
    key="region_key",
    fields=(Field("id"), Field("country_id"), Field("region_desc", TEXT, width=256)),
    parents=(Parent(COUNTRY),),
)

STORE = Entity(
    "store",
    key="store_key",
    fields=(Field("id"), Field("region_id"), Field("store_desc", TEXT, width=256)),
    parents=(Parent(REGION),),
)

CATEGORY = Entity(
    "category",
    key="category_key",
    fields=(Field("id"), Field("category_desc", TEXT, width=1024)),
)

SUBCATEGORY = Entity(
    "subcategory",
    key="subcategory_key",
    fields=(
        Field("id"),
        Field("category_id"),
        Field("subcategory_desc", TEXT, width=256),
    ),
    parents=(Parent(CATEGORY),),
)

PRODUCT = Entity(
    "product",
    key="product_key",
    fields=(
        Field("id"),
        Field("subcategory_id"),
        Field("product_desc", TEXT, width=256),
    ),
    parents=(Parent(SUBCATEGORY),),
)

CUSTOMER = Entity(
    "customer",
    key="customer_key",
    fields=(
        Field("id"),
        Field("customer_first_name", TEXT, width=256),
        Field("customer_middle_name", TEXT, width=256),
        Field("customer_last_name", TEXT, width=256),
        Field("customer_address", TEXT, width=256),
    ),
    policy=RESTAMP,
)

SALES = Entity(
    "sales",
    key="sales_key",
    fields=(
        Field("id"),
        Field("store_id", required=True),
        Field("product_id", required=True),
        Field("customer_id"),
        Field("transaction_time", TIME),
        Field("quantity"),
        Field("amount", MONEY),
        Field("discount", MONEY),
    ),
    parents=(Parent(STORE), Parent(PRODUCT), Parent(CUSTOMER, required=False)),
)

# Bridge table mapping each sale to its store, region and country, keyed by the full extract's id.
LOCATION_HIERARCHY = Entity(
    "location_hierarchy",
    key="location_key",
    fields=(
        Field("id"),
        Field("sales_id"),
        Field("store_id"),
        Field("region_id"),
        Field("country_id"),
    ),
    parents=(
        Parent(SALES, required=False),
        Parent(STORE),
        Parent(REGION),
        Parent(COUNTRY),
    ),
    policy=KEYS_ONLY,
)

# The same bridge keyed by sale id, for incremental deliveries, which have no bridge ids.
SALE_LOCATION = Entity(
    "sale_location",
    key="location_key",
    fields=LOCATION_HIERARCHY.fields[1:],
    parents=(Parent(STORE), Parent(REGION), Parent(COUNTRY)),
    policy=KEYS_ONLY,
)

DIMENSIONS = (COUNTRY, REGION, STORE, CATEGORY, SUBCATEGORY, PRODUCT, CUSTOMER)
SOURCE_ENTITIES = (*DIMENSIONS, SALES)
WAREHOUSE_ENTITIES = (*SOURCE_ENTITIES, LOCATION_HIERARCHY)

# Entities that receive incremental deliveries after the full extract.
DELIVERED_ENTITIES = (PRODUCT, CUSTOMER, SALES)
