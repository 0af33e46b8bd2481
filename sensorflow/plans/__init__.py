"""The temperature job assembled from the transforms, for the topic, landing files and exports."""
