"""Table storage backends: directories, CSV files, relational databases and warehouses."""
