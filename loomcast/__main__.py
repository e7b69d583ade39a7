import sys

from loomcast.cli import main

sys.exit(main())
