"""Sources and sinks: layer tables, landed JSON-lines files and the review topic."""
