"""Reading and writing ledger tables and raw inputs."""
