"""Jobs of the music-store warehouse: the star load and the reports over it."""
