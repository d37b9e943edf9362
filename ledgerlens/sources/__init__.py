"""Input tables and published outputs."""

from ledgerlens.sources.tables import (
    CUSTOMER_UPDATES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    SCHEMAS,
    SchemaMismatch,
    columns_of,
    read_customer_updates,
    read_dim_customers,
    read_dim_products,
    read_fact_sales,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "CUSTOMER_UPDATES", "DIM_CUSTOMERS", "DIM_PRODUCTS", "FACT_SALES", "SCHEMAS", "SchemaMismatch",
    "columns_of", "read_customer_updates", "read_dim_customers", "read_dim_products",
    "read_fact_sales", "read_table", "require_columns", "table_path",
]
