"""DataFrame and timeline transformations that turn raw visits into encounters."""
