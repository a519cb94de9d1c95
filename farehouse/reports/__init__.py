"""Reports on revenue, demand, routes and the fleet."""
