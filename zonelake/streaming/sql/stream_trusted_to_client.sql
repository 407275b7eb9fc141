FROM publish_mechanical_failures
