"""Models trained on trip data: tariffs, durations, tips, demand, zone types and anomalies.

Each model first aggregates the trips into sums or histograms, so the number of full scans is fixed
and iterative steps run on a much smaller table.
"""
