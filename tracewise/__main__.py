import sys

from tracewise.cli import main

sys.exit(main())
