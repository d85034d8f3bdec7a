"""Current and historical state of the country store, reconstructed from uploads and their ready markers."""
