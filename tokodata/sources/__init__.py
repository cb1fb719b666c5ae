"""Reading and writing warehouse tables: files, JDBC, snapshots and JSON exports."""
