"""DataFrame transforms: staging, prices, flows, alerts, weather, incremental merges."""
