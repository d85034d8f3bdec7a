"""Generate a synthetic population from the locations and first names inputs."""
