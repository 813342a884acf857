"""Calendar, category hierarchy, history tables, SCD Type 2 dimensions and the sales fact table."""
