"""Graph algorithms on the network of trips between zones.

Trips are first aggregated to one edge per route. Each iteration of an algorithm is a join and an aggregation
over those edges. Its result is materialised to shared storage,
so query plans stay short and losing an executor recomputes only one iteration.
"""
