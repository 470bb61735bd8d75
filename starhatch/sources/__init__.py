"""Readers that parse each pipeline layer (API, landing, staging, star schema, log) into typed rows."""
