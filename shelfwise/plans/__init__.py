"""The jobs, one module per area, with their reference SQL in the *_sql modules."""
