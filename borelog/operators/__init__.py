"""DataFrame -> DataFrame operators. Stateless ones serve batch and streams alike."""
