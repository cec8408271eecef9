"""Statistical models of the trip data. Each aggregates all trips in a single scan and is fitted to the aggregates."""
