"""Clean development project records and enrich them with country indicators."""
