"""Sources and sinks: the landed log, the load manifest, queued change files and exports."""
