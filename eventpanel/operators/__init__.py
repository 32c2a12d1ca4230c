"""Generic DataFrame transformations. They take column names as arguments and assume no particular table schema."""
