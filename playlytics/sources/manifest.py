"""A small JSON manifest that persists state between jobs."""

import json

from playlytics.sources.files import Location


class Manifest:
    """A folder of numbered manifest versions. Each version is immutable and written atomically."""

    def __init__(self, folder: Location):
        self._folder = folder

    def read(self) -> dict:
        """Return the latest version, or an empty dict if there is none."""
        versions = self._versions()
        return json.loads((self._folder / versions[-1]).read()) if versions else {}

    def update(self, **entries: object) -> None:
        """Merge ``entries`` into the manifest, writing a new version only if it changes."""
        current = self.read()
        if current | entries != current:
            name = f"{len(self._versions()):09d}.json"
            self._folder.publish(name, json.dumps(current | entries).encode())

    def _versions(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]
