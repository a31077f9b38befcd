"""Readers and writers: lake files, CSV transfer files, warehouse tables."""
