"""Warehouse models: staging, enrichment, the load fact table and its dimensions."""
