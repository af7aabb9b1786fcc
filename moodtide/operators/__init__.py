"""DataFrame -> DataFrame building blocks of the feeling tracker."""
