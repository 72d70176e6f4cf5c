"""Sources and sinks: landed feed pages, the live feed API, and layered tables."""
